-- uses: order_headers, order_lines, present_entities
select order_key, pos, sku,
       if(pos is null, 0, quantity) as quantity,
       if(pos is null, 0, line_total) as line_total,
       if(pos is null, 0, base_price) as base_price,
       if(pos is null, 'na', gift_mask) as gift_mask,
       d ->> 'integrationKey' as product_key,
       d ->> 'ean' as ean,
       d ->> 'name' as product_name,
       d ->> 'commercialName' as commercial_name,
       d ->> 'manufacturerAID' as manufacturer_code,
       d ->> 'manufacturerName' as manufacturer_name
from order_headers
left join order_lines using (order_key)
left join present_entities on entity = 'product' and parent_key = entry_key and (d ->> 'code') = sku
