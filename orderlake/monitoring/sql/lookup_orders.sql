-- uses: order_headers, stored_orders
select order_key,
       h.order_key is not null as found,
       s.order_total as stored_total,
       h.order_guid as source_guid,
       h.order_total as source_total,
       h.business_date as source_date,
       found and s.order_total is not distinct from h.order_total as totals_agree
from stored_orders s left join order_headers h using (order_key)
