-- uses: stored_orders
with dated as (
    select *, date_trunc('month', min(business_date) over (partition by tax_id_hash))::date as cohort_month
    from stored_orders
    where tax_id_hash is not null and business_date is not null
), cells as (
    select cohort_month,
           date_diff('month', cohort_month, business_date)::int as months_since,
           count(distinct tax_id_hash) as customers,
           count(*) as orders,
           coalesce(sum(order_total), 0)::decimal(28, 2) as revenue
    from dated
    group by all
)
select *, customers / first_value(customers) over (partition by cohort_month order by months_since) as retention
from cells
