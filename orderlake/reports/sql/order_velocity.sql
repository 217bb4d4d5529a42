-- uses: stored_orders
select this.order_key, this.tax_id_hash, this.created_at,
       count(*) as orders_24h,
       coalesce(sum(other.order_total), 0)::decimal(28, 2) as spend_24h
from stored_orders this
join stored_orders other
    on other.tax_id_hash = this.tax_id_hash
    and other.created_at > this.created_at - interval 24 hours
    and other.created_at <= this.created_at
group by all
