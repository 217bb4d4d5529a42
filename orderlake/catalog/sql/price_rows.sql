-- uses: list_elements
select parent_key as product_key, pos,
       string_split(parent_key, '|')[3] as sku,
       try_cast(regexp_extract(e ->> 'priority', '^-?\d+$') as bigint) as priority,
       try_cast(regexp_extract(e ->> 'price', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as price,
       try_cast(regexp_extract(e ->> 'VAPriceStart', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as start_price,
       try_cast(regexp_extract(e ->> 'VAPriceEnd', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as end_price,
       try_cast(regexp_extract(e ->> 'startTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as valid_from,
       try_cast(regexp_extract(e ->> 'endTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as valid_to
from list_elements
where entity = 'prices'
