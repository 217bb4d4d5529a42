-- uses: stored_orders, keyed_fact
with largest as (
    select order_key
    from stored_orders
    where coalesce(order_status, '') not in ('COMPLETED', 'CANCELLED')
    order by order_total desc nulls last, order_key
    limit 10
)
select * exclude (order_key) from keyed_fact semi join largest using (order_key)
