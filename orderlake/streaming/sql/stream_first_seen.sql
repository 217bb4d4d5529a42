-- uses: dated_sightings
select order_key, business_date, fetched_at as seen_at, order_total
from dated_sightings
where same_day
qualify row_number() over (partition by order_key, business_date order by arrival) = 1
