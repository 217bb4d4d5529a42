-- uses: online_products
select sku, product_key, product_name, commercial_name, product_key is not null as found
from (select distinct sku from loaded_lines where sku is not null) left join online_products using (sku)
