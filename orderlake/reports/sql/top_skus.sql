-- uses: stored_lines
with sales as (
    select business_date, sku,
           coalesce(sum(line_total), 0)::decimal(28, 2) as revenue,
           coalesce(sum(quantity), 0)::bigint as units,
           count(distinct order_key) as orders
    from stored_lines
    where business_date is not null
    group by all
)
select business_date,
       (row_number() over (partition by business_date order by revenue desc, sku))::int as place,
       sku, revenue, units, orders
from sales
qualify place <= 10
