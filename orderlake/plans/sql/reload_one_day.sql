-- uses: corrupt_order_keys, keyed_fact, keyed_lines
with blocking as (
    select * from order_headers semi join corrupt_order_keys using (order_key)
    where business_date = '2024-07-01'
), afterwards as (
    select * from keyed_lines where exists (select 1 from blocking)
    union all
    select * from keyed_fact where not exists (select 1 from blocking)
)
select * exclude (
    order_key, sales_application, asb_id, delivery_status, order_type, region_code, consignment_status
)
from afterwards
where business_date = '2024-07-01'
