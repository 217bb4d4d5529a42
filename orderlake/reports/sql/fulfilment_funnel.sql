-- uses: order_headers, payment_outcome, consignment_status
with stages as (
    select order_key, business_date,
           bool_or(payment_status = 'ACCEPTED') as is_paid,
           bool_or(pos is not null) as is_consigned,
           bool_or(invoice_number is not null) as is_invoiced,
           bool_and(status is not distinct from 'DELIVERED') as is_delivered
    from order_headers
    join payment_outcome using (order_key)
    left join consignment_status using (order_key)
    group by all
)
select business_date,
       count(*) as orders,
       count(*) filter (is_paid) as paid,
       count(*) filter (is_consigned) as consigned,
       count(*) filter (is_invoiced) as invoiced,
       count(*) filter (is_delivered) as delivered
from stages
group by all
