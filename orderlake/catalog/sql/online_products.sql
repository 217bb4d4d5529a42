select integration_key as product_key, product_code as sku, product_name, commercial_name, average_rating
from product_records
where split_part(integration_key, '|', 1) = 'Online'
qualify row_number() over (partition by integration_key order by fetched_at desc, record_id desc) = 1
