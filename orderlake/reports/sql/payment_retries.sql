-- uses: payment_attempts
with first_attempts as (
    select *,
           count(*) over (partition by order_key) as attempts,
           min(payment_at) filter (issuer_status = 'APPROVED') over (partition by order_key) as approved_at
    from payment_attempts
    where payment_at is not null
    qualify row_number() over (partition by order_key order by payment_at, pos) = 1
)
select payment_provider, issuer_code,
       count(*) as declined_orders,
       count(*) filter (attempts > 1) as retried_orders,
       count(approved_at) as recovered_orders,
       avg(epoch(approved_at - payment_at)) as mean_recovery_seconds
from first_attempts
where issuer_status = 'DECLINED'
group by all
