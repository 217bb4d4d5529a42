-- uses: decoded_responses
select entity,
       time_bucket(interval 15 minutes, fetched_at) as window_start,
       count(*) as responses,
       count(*) filter (outcome = 'error') as errors,
       count(*) filter (outcome = 'corrupt') as corrupt,
       avg((outcome = 'corrupt')::int) as corrupt_rate
from decoded_responses
where source = 'order_responses'
group by all
