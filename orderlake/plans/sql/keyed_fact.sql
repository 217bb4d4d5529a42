-- uses: order_fact
select order_number || '|' || coalesce(shop_code, 'null') as order_key, * from order_fact
