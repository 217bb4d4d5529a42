-- uses: list_elements
select parent_key as transaction_code, pos,
       e ->> 'transactionStatus' as payment_status,
       try_cast(regexp_extract(e ->> 'amount', '^-?\d+(\.\d\d?)?$') as decimal(18, 2)) as payment_amount,
       try_cast(regexp_extract(e ->> 'VAPTTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as payment_entry_at,
       e ->> 'transactionStatusDetails' as payment_status_detail
from list_elements
where entity = 'paymentEntries'
qualify rank() over (partition by parent_key order by payment_entry_at desc nulls last) = 1
