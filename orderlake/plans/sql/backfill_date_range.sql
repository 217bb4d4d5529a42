-- uses: order_headers, corrupt_order_keys, keyed_fact, keyed_lines
with days as (
    select date '2024-06-03' + n::int as business_date, n // 3 as batch from range(7) numbers (n)
), replaced as (
    select business_date from days
    where batch not in (
        select batch from days join order_headers using (business_date) semi join corrupt_order_keys using (order_key)
    )
), contenders as (
    select *, null as rebuilt_order from keyed_lines anti join replaced using (business_date)
    union all
    select *, order_key from keyed_fact semi join replaced using (business_date)
)
select order_number, sku, quantity, row_id, shop_code, order_guid, business_date, created_at, loaded_at,
       order_status, order_total, tax_id_hash, region_code, consignment_status
from contenders
qualify row_number() over (
    partition by order_number, sku, quantity order by rebuilt_order desc nulls last, row_id desc
) = 1
