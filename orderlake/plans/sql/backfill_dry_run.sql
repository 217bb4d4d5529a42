-- uses: keyed_fact, keyed_lines
with stored as (
    select business_date, order_key, count(*) as n, last(order_status order by loaded_at, row_id) as old_status
    from keyed_lines
    group by all
), rebuilt as (
    select business_date, order_key, count(*) as n, first(order_status) as new_status
    from keyed_fact
    group by all
)
select business_date, order_key,
       coalesce(stored.n, 0) as old_rows,
       coalesce(rebuilt.n, 0) as new_rows,
       old_status, new_status,
       case when old_rows = 0 then 'added'
            when new_rows = 0 then 'removed'
            when old_rows <> new_rows or old_status is distinct from new_status then 'changed'
            else 'same' end as effect
from stored full join rebuilt using (business_date, order_key)
where business_date between '2024-06-01' and '2024-06-30'
