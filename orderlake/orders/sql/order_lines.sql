-- uses: list_elements
with entries as (
    select parent_key as order_key, pos, e, e ->> 'discountValuesInternal' as discounts
    from list_elements
    where entity = 'entries'
), masks as (
    select order_key, string_agg(if((e ->> 'giveAway') = 'true', '1', '0'), '|' order by pos) as gift_mask
    from entries
    group by all
)
select order_key,
       min(pos) as pos,
       e ->> 'integrationKey' as entry_key,
       string_split(e ->> 'integrationKey', '|')[5] as sku,
       try_cast(regexp_extract(e ->> 'quantity', '^-?\d+$') as bigint) as quantity,
       try_cast(regexp_extract(e ->> 'totalPrice', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as line_total,
       try_cast(regexp_extract(e ->> 'basePrice', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as base_price,
       try_cast(regexp_extract(e ->> 'VAEntryDiscount', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as entry_discount,
       case when coalesce(length(discounts), 0) <= 2 then 0
            else try_cast(regexp_extract(split_part(discounts, '#', 2), '^-?\d+(\.\d\d?)?$') as decimal(18, 2))
       end as internal_discount,
       gift_mask
from entries join masks using (order_key)
group by all
