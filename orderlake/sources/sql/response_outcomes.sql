-- uses: decoded_responses
select source, entity, outcome,
       count(*) as responses,
       count(*) filter (is_current) as current_responses,
       sum(case when outcome <> 'ok' then 0
                when json_type(d, '$.results') = 'ARRAY' then json_array_length(d, '$.results')
                else 1 end)::bigint as records
from decoded_responses
where source <> 'lookup_responses'
group by all
