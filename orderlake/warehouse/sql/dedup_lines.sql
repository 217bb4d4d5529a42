select order_guid, * exclude (order_guid)
from loaded_lines
qualify row_number() over (partition by order_number, sku, quantity order by row_id desc) = 1
