select integration_key as stock_key,
       product_code as sku,
       string_split(integration_key, '|')[2] as warehouse,
       available, over_selling, reserved,
       over_selling + available - reserved as sellable,
       try_cast(regexp_extract(creation_time, '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as created_at,
       delivery_time
from stock_levels
qualify row_number() over (partition by integration_key order by fetched_at desc, record_id desc) = 1
