-- uses: stored_lines, price_rows
select order_key, s.sku, quantity, line_total, base_price,
       price as list_price,
       (base_price - price)::decimal(18, 2) as price_gap
from stored_lines s
left join price_rows
    on product_key = 'Online|demoCatalog|' || s.sku
    and price is not null
    and created_at >= coalesce(valid_from, '-infinity')
    and created_at <= coalesce(valid_to, 'infinity')
qualify row_number() over (
    partition by order_key, s.sku, quantity, line_total, base_price order by priority desc nulls last, pos
) = 1
