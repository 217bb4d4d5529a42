-- uses: online_products, list_elements
select product_key, pos, sku, if(pos is null, 'na', e ->> 'name') as class_name
from online_products left join list_elements on entity = 'classificationClasses' and parent_key = product_key
