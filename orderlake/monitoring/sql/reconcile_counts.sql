-- uses: order_headers, keyed_lines
select coalesce(h.business_date, s.business_date) as business_date,
       count(h.order_key) as source_orders,
       count(s.order_key) as loaded_orders,
       source_orders - loaded_orders as difference,
       count(*) filter (s.order_key is null) as missing_orders,
       count(*) filter (h.order_key is null) as extra_orders
from order_headers h
full join (select distinct business_date, order_key from keyed_lines) s
    on h.order_key = s.order_key and h.business_date is not distinct from s.business_date
group by 1
