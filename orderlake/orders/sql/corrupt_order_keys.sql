-- uses: required_requests, order_links
select distinct order_key
from (select * from order_links union all select order_key, entity, order_key from required_requests)
join decoded_responses using (entity, parent_key)
where is_current and outcome = 'corrupt'
