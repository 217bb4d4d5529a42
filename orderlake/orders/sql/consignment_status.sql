-- uses: list_elements
select c.parent_key as order_key, pos,
       e ->> 'code' as consignment_code,
       e ->> 'erpCode' as erp_code,
       e ->> 'trackingID' as tracking_id,
       e ->> 'invoiceNumber' as invoice_number,
       e ->> 'invoiceSeriesNumber' as invoice_series,
       try_cast(regexp_extract(e ->> 'VAConsignmentCreationTime', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp)
           as consignment_created_at,
       try_cast(regexp_extract(e ->> 'shippingDate', '^[\d-]{10}T[\d:]{8}(\.\d+)?$') as timestamp) as shipped_at,
       case when tracking_id is null then e ->> 'erpErrorMessage' end as erp_message,
       if(d is null, 'na', d ->> 'code') as status
from list_elements c
left join present_entities s on s.entity = 'consignmentStatus' and s.parent_key = (e ->> 'code')
where c.entity = 'consignments'
