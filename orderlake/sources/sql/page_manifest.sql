with latest as (
    select listing_id, page, body, case when json_valid(body) then body::json end as document
    from order_pages
    qualify row_number() over (partition by listing_id, page order by fetched_at desc, response_id desc) = 1
), counts as (
    select listing_id, try_cast(regexp_extract(body, '^\d+$') as bigint) as n from latest where page is null
), expected as (
    select listing_id, n, unnest(range(0, n, 1000)) as page_offset from counts
)
select expected.listing_id,
       (page_offset // 1000 + 1)::int as page,
       page_offset,
       least(1000, n - page_offset) as expected_orders,
       case when latest.listing_id is null then 'absent'
            when document is null then 'corrupt'
            when json_type(document, '$.d') is distinct from 'OBJECT' then 'error'
            when (document -> '$.d.results')::varchar = '[]' then 'empty'
            else 'ok' end as outcome,
       coalesce(json_array_length(document, '$.d.results'), 0)::bigint as listed_orders,
       listed_orders = expected_orders as complete
from expected
left join latest on latest.listing_id = expected.listing_id and latest.page = page_offset // 1000 + 1
