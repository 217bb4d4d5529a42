-- uses: order_headers, corrupt_order_keys
with batched as (
    select date '2024-06-01' + ((business_date - date '2024-06-01') // 3 * 3)::int as batch_start,
           strftime(created_at, '%Y-%m-%dT%H:%M:%S') as created,
           order_key in (select order_key from corrupt_order_keys) as corrupt
    from order_headers
    where business_date between '2024-06-01' and '2024-06-30'
)
select batch_start,
       batch_start + 2 as batch_end,
       count(*) as orders,
       count(*) filter (corrupt) as corrupt_orders,
       coalesce(string_agg(distinct created, ',' order by created), '') as failed_dates
from batched
group by all
having bool_or(corrupt)
