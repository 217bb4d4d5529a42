-- uses: stored_orders
select payment_provider, card_brand, installments,
       count(*) as orders,
       count(*) filter (payment_status = 'ACCEPTED') as accepted,
       count(*) filter (payment_status = 'REJECTED') as rejected,
       avg((payment_status = 'ACCEPTED')::int) as approval_rate,
       coalesce(sum(order_total) filter (payment_status = 'REJECTED'), 0)::decimal(28, 2) as rejected_value
from stored_orders
where payment_status <> 'na'
group by all
