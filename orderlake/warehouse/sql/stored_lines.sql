-- uses: stored_orders
select distinct order_key, sku, quantity, line_total, base_price, o.order_number, o.business_date, o.created_at
from keyed_lines join stored_orders o using (order_key, loaded_at)
where sku is not null
