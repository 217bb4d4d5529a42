-- uses: present_entities
select entity, parent_key, (generate_subscripts(items, 1) - 1)::int as pos, unnest(items) as e
from (select *, json_extract(d, '$.results[*]') as items from present_entities)
