-- uses: order_headers, present_entities
select order_key,
       if(d is null, 'na', d ->> 'uid') as customer_uid,
       if(d is null, 'na', d ->> 'name') as customer_name,
       sha256(if(d is null, 'na', d ->> 'VACPF') || 'demo-salt') as tax_id_hash,
       sha256(if(d is null, 'na', d ->> 'VAMobile') || 'demo-salt') as mobile_hash,
       sha256(email || 'demo-salt') as email_hash,
       sha256(phone || 'demo-salt') as phone_hash
from order_headers left join present_entities on entity = 'user' and parent_key = order_key
