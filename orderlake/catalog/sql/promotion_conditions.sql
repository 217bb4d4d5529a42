-- uses: current_rules
with words as (
    select *, regexp_extract_all(conditions, '"value":\["([\pL\pN_]+)', 1) as heads from current_rules
)
select rule_code,
       if(contains(conditions, 'coupons'), 'S', 'N') as coupon_flag,
       list_filter(
           list_transform(heads, lambda word: regexp_extract(word, '[\pL\pN_]+\p{Nd}+|[\pL\pN_]+_[\pL\pN_]+')),
           lambda code: code <> ''
       )[1] as coupon_code,
       nullif(regexp_extract(conditions, '[\pL\pN_]+::demoCatalog'), '') as product_ref,
       nullif(regexp_extract(conditions, '([\pL\pN_]+)::demoCatalog', 1), '') as sku
from words
