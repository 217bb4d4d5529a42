-- uses: list_elements
select parent_key as product_key, pos, string_split(parent_key, '|')[3] as sku, e ->> 'code' as video_code
from list_elements
where entity = 'videoList'
