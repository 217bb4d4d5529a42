-- uses: rebuildable_days, keyed_fact, keyed_lines
with clean as (
    select * from keyed_lines
    qualify row_number() over (partition by order_number, sku, quantity order by row_id desc) = 1
), loaded as (
    select * from clean
    union all
    select * from keyed_fact anti join clean using (order_key, business_date) where business_date = '2024-07-01'
), replaced as (
    select * from rebuildable_days where business_date >= '2024-06-16'
), contenders as (
    select *, null as rebuilt_order from loaded anti join replaced using (business_date)
    union all
    select *, order_key from keyed_fact semi join replaced using (business_date)
)
select * exclude (order_key, rebuilt_order)
from contenders
qualify row_number() over (
    partition by order_number, sku, quantity order by rebuilt_order desc nulls last, row_id desc
) = 1
