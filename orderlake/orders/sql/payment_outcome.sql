-- uses: order_headers, latest_transactions, latest_payment_entries
with transactions as (
    select *, first_value(transaction_code) over (partition by order_key order by pos) as first_code
    from latest_transactions
)
select order_key,
       t.pos as transaction_pos,
       e.pos as entry_pos,
       if(t.pos is null, 'na', t.transaction_code) as transaction_code,
       payment_at,
       if(t.pos is null, '', issuer_code) as issuer_code,
       if(t.pos is null, 'na', authorization_code) as authorization_code,
       if(t.pos is null, 'na', issuer_status) as issuer_status,
       if(t.pos is null, 'na', request_token) as request_token,
       if(t.pos is null, 'na', payment_provider) as payment_provider,
       if(e.pos is null, 'na', payment_status) as payment_status,
       payment_amount,
       payment_entry_at,
       if(e.pos is null, 'na', payment_status_detail) as payment_status_detail
from order_headers
left join transactions t using (order_key)
left join latest_payment_entries e on e.transaction_code = first_code
