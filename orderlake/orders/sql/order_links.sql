-- uses: order_lines, latest_transactions, consignment_status, order_countries
select order_key, 'product' as entity, entry_key as parent_key from order_lines
union select order_key, 'consignmentStatus', consignment_code from consignment_status
union select order_key, 'region', address_id from order_countries
union select order_key, 'paymentEntries', first(transaction_code order by pos) from latest_transactions group by 1
