-- uses: order_headers, list_elements
with joined as (
    select parent_key as order_key,
           if(count(e ->> 'value') = count(*), string_agg(e ->> 'value', '|' order by pos), 'na') as codes
    from list_elements
    where entity = 'appliedCouponCodes'
    group by all
), pieces as (
    select order_key, string_split(coalesce(codes, if(d is null, 'na', '')), '|') as slots
    from order_headers
    left join joined using (order_key)
    left join present_entities on entity = 'appliedCouponCodes' and parent_key = order_key
)
select order_key, slots[1] as internal_coupon, coalesce(slots[2], 'na') as cart_coupon from pieces
