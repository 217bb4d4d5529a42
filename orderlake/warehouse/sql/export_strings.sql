with formatted as (
    select order_guid, * exclude (order_guid, business_date) replace (
        strftime(created_at, '%Y-%m-%d %H:%M:%S') as created_at,
        strftime(loaded_at, '%Y-%m-%d %H:%M:%S') as loaded_at,
        strftime(payment_at, '%Y-%m-%d %H:%M:%S') as payment_at,
        strftime(payment_entry_at, '%Y-%m-%d %H:%M:%S') as payment_entry_at,
        strftime(consignment_created_at, '%Y-%m-%d %H:%M:%S') as consignment_created_at
    )
    from loaded_lines
)
select coalesce(columns(*)::varchar, 'None') from formatted
