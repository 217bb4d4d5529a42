select row_id, order_number, shop_code, sku, line_total, created_at, business_date
from loaded_lines
where (business_date = '2024-05-15' or business_date between '2024-06-10' and '2024-06-12') is not true
