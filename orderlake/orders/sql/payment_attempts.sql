-- uses: list_elements
select parent_key as order_key, pos,
       e ->> 'code' as transaction_code,
       try_cast(regexp_extract(e ->> 'VAPaymentTransactionTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp)
           as payment_at,
       e ->> 'VANormalizedFICode' as issuer_code,
       e ->> 'VAAuthorizationCode' as authorization_code,
       e ->> 'VANormalizedFIStatus' as issuer_status,
       e ->> 'requestToken' as request_token,
       e ->> 'paymentProvider' as payment_provider
from list_elements
where entity = 'paymentTransactions'
