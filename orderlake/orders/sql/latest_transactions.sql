-- uses: payment_attempts
select * from payment_attempts
qualify rank() over (partition by order_key order by payment_at desc nulls last) = 1
