-- uses: decoded_responses
select parent_key as product_key, d ->> 'code' as approval_status, d is not null as answered
from decoded_responses
where entity = 'approvalStatus' and is_current
