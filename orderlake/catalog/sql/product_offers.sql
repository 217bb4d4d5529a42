-- uses: online_products, top_priority_prices, product_barcodes, stock_availability
select product_key,
       (select first(price order by pos) from top_priority_prices where product_key = p.product_key) as price,
       (select count(distinct barcode) from product_barcodes where product_key = p.product_key) as barcodes,
       coalesce((select sum(sellable) from stock_availability where sku = p.sku), 0)::bigint as sellable
from online_products p
