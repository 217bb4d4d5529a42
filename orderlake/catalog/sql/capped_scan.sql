select (row_number() over (order by fetched_at desc, record_id))::int as seq,
       record_id, integration_key as product_key, product_code as sku, product_name
from (select distinct * from product_records)
qualify seq <= 1000
