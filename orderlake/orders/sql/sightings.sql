-- uses: page_elements
select fetched_at, page, response_id, pos,
       (e ->> 'code') || '|' || coalesce(nullif(e ->> 'shopCode', 'None'), 'null') as order_key,
       e ->> 'code' as order_number,
       nullif(e ->> 'shopCode', 'None') as shop_code,
       e ->> 'guid' as order_guid,
       e ->> 'name' as order_name,
       e ->> 'email' as email,
       e ->> 'phone' as phone,
       e ->> 'asbId' as asb_id,
       try_cast(regexp_extract(e ->> 'creationtime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as created_utc,
       try_cast(regexp_extract(e ->> 'VACreationTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as created_at,
       (created_utc - interval 3 hours)::date as business_date,
       try_cast(regexp_extract(e ->> 'totalPrice', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as order_total,
       try_cast(regexp_extract(e ->> 'totalDiscounts', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as order_discount,
       case when coalesce(length(cart), 0) <= 2 then 0
            else try_cast(regexp_extract(split_part(cart, '#', 2), '^-?\d+(\.\d\d?)?$') as decimal(18, 2))
       end as cart_discount
from (select *, e ->> 'globalDiscountValuesInternal' as cart from page_elements)
where (e ->> 'code') is not null
