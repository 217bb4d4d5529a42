-- uses: list_elements
select parent_key as order_key, pos,
       e ->> 'code' as discount_code,
       try_cast(regexp_extract(e ->> 'value', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as discount_value
from list_elements
where entity = 'discounts'
