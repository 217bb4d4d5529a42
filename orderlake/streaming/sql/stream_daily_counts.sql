-- uses: dated_sightings
select business_date,
       count(distinct order_key) as orders,
       count(distinct order_key) filter (same_day) as same_day_orders
from dated_sightings
group by all
