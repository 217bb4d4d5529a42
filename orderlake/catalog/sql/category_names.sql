-- uses: list_elements
select parent_key as product_key, list(e ->> 'name' order by pos) as names
from list_elements
where entity = 'supercategories'
group by all
