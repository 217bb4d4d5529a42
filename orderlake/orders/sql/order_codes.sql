-- uses: order_headers, present_entities
select order_key,
       if(s.d is null, 'na', s.d ->> 'code') as order_status,
       if(a.d is null, 'na', a.d ->> 'code') as sales_application,
       if(ds.d is null, 'na', ds.d ->> 'code') as delivery_status,
       if(t.d is null, 'na', t.d ->> 'code') as order_type,
       if(v.d is null, '0', v.d ->> 'uid') as vendor_login,
       if(i.d is null, 0, try_cast(regexp_extract(i.d ->> 'deliveryTimeInDays', '^-?\d+$') as bigint))
           as delivery_days
from order_headers
left join present_entities s on s.entity = 'status' and s.parent_key = order_key
left join present_entities a on a.entity = 'salesApplication' and a.parent_key = order_key
left join present_entities ds on ds.entity = 'deliveryStatus' and ds.parent_key = order_key
left join present_entities t on t.entity = 'orderType' and t.parent_key = order_key
left join present_entities v on v.entity = 'vendor' and v.parent_key = order_key
left join present_entities i on i.entity = 'deliveryInfo' and i.parent_key = order_key
