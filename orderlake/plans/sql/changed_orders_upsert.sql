-- uses: keyed_fact, stored_orders
with merged as (
    select order_key,
           if(s.order_key is null, 'inserted', 'updated') as action,
           f.order_status, f.order_total, f.loaded_at,
           count(*) as stored_rows
    from keyed_fact f left join stored_orders s using (order_key)
    where s.order_key is null or (f.order_status <> 'na' and f.order_status is distinct from s.order_status)
    group by all
)
select * from merged
union all
select order_key, 'kept', order_status, order_total, loaded_at, stored_rows
from stored_orders anti join merged using (order_key)
