-- uses: list_elements
select replace(entity, 'Names', '') as kind, parent_key as owner_key, pos,
       e ->> 'language' as language_code,
       e ->> 'name' as localized_name
from list_elements
where entity in ('regionNames', 'categoryNames')
