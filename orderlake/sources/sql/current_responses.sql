-- uses: decoded_responses
select source, entity, parent_key, response_id, fetched_at, body,
       count(*) over (partition by source, entity, parent_key) as fetches
from decoded_responses
where source in ('order_responses', 'link_responses')
qualify is_current
