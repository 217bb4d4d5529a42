-- uses: keyed_lines
select loaded_at,
       min(created_at::date) as first_day,
       max(created_at::date) as last_day,
       count(*) as stored_rows,
       count(distinct order_key) as orders
from keyed_lines
group by all
