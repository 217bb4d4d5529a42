with pages as (
    select *, json_extract(case when json_valid(body) then body end, '$.d.results[*]') as items
    from (select distinct * from order_pages where page is not null)
)
select response_id, listing_id, page, fetched_at,
       (generate_subscripts(items, 1) - 1)::int as pos,
       unnest(items) as e
from pages
