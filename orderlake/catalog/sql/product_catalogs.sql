-- uses: present_entities
select product_key,
       v.d ->> 'version' as catalog_version,
       v.d ->> 'integrationKey' as version_key,
       c.d ->> 'id' as catalog_id
from (select distinct integration_key as product_key from product_records)
left join present_entities v on v.entity = 'catalogVersion' and v.parent_key = product_key
left join present_entities c on c.entity = 'catalog' and c.parent_key = (v.d ->> 'integrationKey')
