-- uses: online_products, category_names
select product_key, sku,
       names[1] as level_1, names[2] as level_2, names[3] as level_3,
       names[4] as level_4, names[5] as level_5, names[6] as level_6,
       coalesce(len(names), 0)::int as category_count
from online_products left join category_names using (product_key)
