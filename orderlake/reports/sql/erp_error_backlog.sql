-- uses: order_headers, consignment_status
with waiting as (
    select *,
           coalesce(string_split(erp_message, ';')[1], 'na') as error_text,
           row_number() over (partition by order_key, error_text) = 1 as counts_value
    from consignment_status join order_headers using (order_key)
    where tracking_id is null
)
select error_text,
       count(*) as consignments,
       count(distinct order_key) as orders,
       coalesce(sum(order_total) filter (counts_value), 0)::decimal(28, 2) as order_value,
       min(consignment_created_at) as oldest_created_at
from waiting
group by all
