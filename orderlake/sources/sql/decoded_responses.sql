-- Every distinct entity response with its payload d, its outcome and whether it is the current one.
with responses as (
    select distinct 'order_responses' as source, * from order_responses
    union all by name select distinct 'link_responses' as source, * from link_responses
    union all by name select distinct 'catalog_responses' as source, * from catalog_responses
    union all by name select distinct 'lookup_responses' as source, * from lookup_responses
), parsed as (
    select *, case when json_valid(body) then body::json end as document from responses
)
select * exclude (document),
       case when json_type(document, '$.d') = 'OBJECT' then document -> '$.d' end as d,
       case when document is null then 'corrupt'
            when json_type(document, '$.d') is distinct from 'OBJECT' then 'error'
            when (document -> '$.d.results')::varchar = '[]' then 'empty'
            else 'ok' end as outcome,
       row_number() over (
           partition by source, entity, parent_key order by fetched_at desc, response_id desc
       ) = 1 as is_current
from parsed
