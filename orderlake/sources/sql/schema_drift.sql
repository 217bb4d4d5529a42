-- uses: decoded_responses
with records as (
    select entity, fetched_at,
           unnest(if(json_type(d, '$.results') = 'ARRAY', json_extract(d, '$.results[*]'), [d])) as record
    from decoded_responses
    where source = 'order_responses' and outcome = 'ok'
), fields as (
    select *, unnest(list_distinct(json_keys(record))) as field
    from (select *, count(*) over (partition by entity) as all_records from records)
)
select entity, field,
       count(*) as records,
       count(*) filter (json_type(record, '$."' || field || '"') = 'NULL') as null_records,
       any_value(all_records) - count(*) as absent_records,
       min(fetched_at) as first_seen,
       max(fetched_at) as last_seen
from fields
group by all
