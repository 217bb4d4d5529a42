-- uses: order_headers, present_entities
select order_key,
       if(d is null, 'na', d ->> 'code') as payment_code,
       try_cast(regexp_extract(d ->> 'VAInstallment', '^-?\d+$') as bigint) as installments,
       try_cast(regexp_extract(d ->> 'VAInstallmentValue', '^-?\d+(\.\d\d?)?$') as decimal(18, 2))
           as installment_amount,
       if(d is null, 'na', d ->> 'VACardType') as card_brand
from order_headers left join present_entities on entity = 'paymentInfo' and parent_key = order_key
