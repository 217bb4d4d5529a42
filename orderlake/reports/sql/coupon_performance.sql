-- uses: stored_orders, promotion_conditions, promotion_discounts
with uses as (
    select order_key, internal_coupon as coupon_code from stored_orders
    union
    select order_key, cart_coupon from stored_orders
), definitions as (
    select coupon_code, count(*) as defined, min(rule_code) as rule_code
    from promotion_conditions
    where coupon_flag = 'S'
    group by all
)
select coupon_code,
       count(*) as orders,
       count(distinct tax_id_hash) as buyers,
       coalesce(sum(order_total), 0)::decimal(28, 2) as revenue,
       coalesce(sum(order_discount), 0)::decimal(28, 2) as discount,
       coalesce(defined, 0) as rules,
       rule_code, discount_amount, discount_kind
from uses
join stored_orders using (order_key)
left join definitions using (coupon_code)
left join promotion_discounts using (rule_code)
where coupon_code not in ('', 'na')
group by all
