select order_number || '|' || coalesce(nullif(shop_code, 'None'), 'null') as order_key,
       order_guid,
       * exclude (order_guid)
from loaded_lines
