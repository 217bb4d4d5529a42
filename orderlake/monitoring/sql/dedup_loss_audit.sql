-- uses: stored_lines
select order_number, sku, quantity,
       count(*) as lines,
       count(distinct order_key) as orders,
       if(count(distinct order_key) > 1, 'shops', 'lines') as cause,
       sum(coalesce(line_total, 0))::decimal(28, 2) as total_at_stake
from stored_lines
group by all
having count(*) > 1
