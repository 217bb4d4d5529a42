-- uses: stored_lines, category_levels, product_datasheet
with sales as (
    select date_trunc('month', business_date)::date as month_start,
           coalesce(nullif(level_1, ''), 'na') as category,
           coalesce(nullif(d.brand, ''), 'na') as brand,
           coalesce(sum(line_total), 0)::decimal(28, 2) as revenue,
           coalesce(sum(quantity), 0)::bigint as units,
           count(distinct order_key) as orders
    from stored_lines s
    left join category_levels c on c.product_key = 'Online|demoCatalog|' || s.sku
    left join product_datasheet d on d.product_key = 'Online|demoCatalog|' || s.sku
    where business_date is not null
    group by all
)
select *, revenue::double / nullif(sum(revenue) over (partition by month_start), 0)::double as revenue_share
from sales
