-- uses: rebuildable_days, keyed_fact, keyed_lines
with contenders as (
    select *, null as rebuilt_order from keyed_lines anti join rebuildable_days using (business_date)
    union all
    select *, order_key from keyed_fact semi join rebuildable_days using (business_date)
), survivors as (
    select * from contenders
    qualify row_number() over (
        partition by order_number, sku, quantity order by rebuilt_order desc nulls last, row_id desc
    ) = 1
)
select business_date,
       count(*) as stored_rows,
       count(rebuilt_order) as rebuilt_rows,
       count(distinct order_key) as orders,
       count(distinct order_key) filter (order_status = 'COMPLETED') as completed_orders,
       coalesce(sum(quantity), 0)::bigint as units
from survivors
group by all
