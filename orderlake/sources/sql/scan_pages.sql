-- uses: page_elements
select response_id, pos, listing_id, page, fetched_at,
       e ->> 'code' as order_number,
       e ->> 'shopCode' as shop_code,
       e ->> 'guid' as order_guid,
       try_cast(regexp_extract(e ->> 'creationtime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as created_utc,
       try_cast(regexp_extract(e ->> 'totalPrice', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as order_total
from page_elements
