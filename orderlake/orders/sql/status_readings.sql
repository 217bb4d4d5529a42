-- uses: decoded_responses
select parent_key as order_key, d ->> 'code' as order_status, fetched_at, response_id
from decoded_responses
where entity = 'status' and (d ->> 'code') is not null
