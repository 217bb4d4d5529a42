-- uses: stored_orders
with sellers as (
    select date_trunc('month', business_date)::date as month_start, vendor_login,
           count(*) as orders,
           count(*) filter (payment_status = 'ACCEPTED') as paid_orders,
           coalesce(sum(order_total) filter (payment_status = 'ACCEPTED'), 0)::decimal(28, 2) as paid_revenue
    from stored_orders
    where business_date is not null and vendor_login <> '0'
    group by all
)
select *, (rank() over (partition by month_start order by paid_revenue desc))::int as place from sellers
