-- uses: required_requests, decoded_responses
select order_key, wanted.entity, business_date,
       if(count(response_id) = 0, 'absent', 'corrupt') as reason,
       count(response_id) as attempts,
       max(fetched_at) as last_fetched_at
from required_requests wanted
left join decoded_responses landed on landed.entity = wanted.entity and parent_key = order_key
group by all
having count(*) filter (is_current and outcome <> 'corrupt') = 0
