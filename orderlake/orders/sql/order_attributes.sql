-- uses: order_customers, order_payment_info, order_codes, order_regions, coupon_slots
select *
from order_headers
join order_customers using (order_key)
join order_payment_info using (order_key)
join order_codes using (order_key)
join order_regions using (order_key)
join coupon_slots using (order_key)
