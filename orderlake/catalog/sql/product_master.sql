-- uses: product_approval, product_catalogs, category_levels, product_datasheet, product_offers
select p.product_key, p.sku, product_name, approval_status, catalog_id, level_1, level_2, brand, model,
       product_class, price, barcodes, sellable
from online_products p
left join product_approval using (product_key)
left join product_catalogs using (product_key)
left join category_levels using (product_key)
left join product_datasheet using (product_key)
left join product_offers using (product_key)
