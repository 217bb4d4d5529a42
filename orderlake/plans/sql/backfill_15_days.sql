-- uses: rebuildable_days, keyed_fact, keyed_lines
with replaced as (
    select * from rebuildable_days where business_date >= '2024-06-16'
), contenders as (
    select *, null as rebuilt_order from keyed_lines anti join replaced using (business_date)
    union all
    select *, order_key from keyed_fact semi join replaced using (business_date)
)
select * exclude (order_key, rebuilt_order)
from contenders
qualify row_number() over (
    partition by order_number, sku, quantity order by rebuilt_order desc nulls last, row_id desc
) = 1
