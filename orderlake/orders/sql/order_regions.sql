-- uses: order_headers, present_entities
select order_key,
       if(a.d is null, 'na', a.d ->> 'id') as address_id,
       if(a.d is null, 'na', a.d ->> 'integrationKey') as address_key,
       if(r.d is null, 'na', r.d ->> 'isocodeShort') as region_code
from order_headers
left join present_entities a on a.entity = 'deliveryAddress' and a.parent_key = order_key
left join present_entities r on r.entity = 'region' and r.parent_key = (a.d ->> 'id')
