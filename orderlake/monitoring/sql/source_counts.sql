-- uses: order_headers
with windows (scope, opens, closes) as (
    values ('orders_today', timestamp '2024-07-01 03:00:00', timestamp '2024-07-02 03:00:00'),
           ('orders_15_days', timestamp '2024-06-16 03:00:00', timestamp '2024-07-01 03:00:00'),
           ('orders_30_days', timestamp '2024-06-01 03:00:00', timestamp '2024-07-01 03:00:00')
)
select scope, count(order_key) as total
from windows left join order_headers on created_utc >= opens and created_utc < closes
group by all
union all
select 'stock_levels', count(distinct integration_key) from stock_levels
