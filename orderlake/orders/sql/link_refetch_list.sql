-- uses: order_headers, order_links
select parent_key, entity,
       count(distinct order_key) as orders,
       if(count(response_id) = 0, 'absent', 'corrupt') as reason,
       count(distinct response_id) as attempts,
       max(fetched_at) as last_fetched_at
from order_links
semi join order_headers using (order_key)
left join decoded_responses using (entity, parent_key)
where parent_key is not null
group by all
having count(*) filter (is_current and outcome <> 'corrupt') = 0
