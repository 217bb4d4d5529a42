-- uses: status_readings
with changes as (
    select *, order_status is distinct from lag(order_status) over in_turn as changed
    from status_readings
    window in_turn as (partition by order_key order by fetched_at, response_id)
), numbered as (
    select *, (sum(changed::int) over (partition by order_key order by fetched_at, response_id))::int as seq
    from changes
)
select order_key, seq, order_status,
       min(fetched_at) as valid_from,
       lead(min(fetched_at)) over (partition by order_key order by seq) as valid_to,
       count(*) as fetches
from numbered
group by order_key, seq, order_status
