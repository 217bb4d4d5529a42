-- uses: sightings, required_requests, decoded_responses
with listed as (
    select order_key, min(fetched_at) as listed_at from sightings group by all
), answers as (
    select order_key, wanted.entity, min(fetched_at) as answered_at
    from required_requests wanted
    join decoded_responses landed on landed.entity = wanted.entity and parent_key = order_key
    where outcome <> 'corrupt'
    group by all
)
select order_key, listed_at,
       count(entity)::int as answered,
       case when count(entity) = 13 then greatest(listed_at, max(answered_at)) end as ready_at
from listed left join answers using (order_key)
group by order_key, listed_at
