-- uses: stored_orders
select (3 - grouping(business_date) - grouping(sales_application) - grouping(region_code))::int as depth,
       business_date, sales_application, region_code,
       count(*) as orders,
       count(*) filter (payment_status = 'ACCEPTED') as paid_orders,
       coalesce(sum(order_total), 0)::decimal(28, 2) as revenue,
       coalesce(sum(order_total) filter (payment_status = 'ACCEPTED'), 0)::decimal(28, 2) as paid_revenue,
       coalesce(sum(order_discount), 0)::decimal(28, 2) as discount
from stored_orders
group by rollup (business_date, sales_application, region_code)
having count(*) > 0
