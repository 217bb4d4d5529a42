-- uses: line_products, payment_outcome, consignment_rollup, order_attributes
-- The rows of the order-line table, with what tells them apart in place of the hashed row id.
select order_key, order_guid,
       concat_ws('|', order_key, coalesce(pos, -1), coalesce(transaction_pos, -1), coalesce(entry_pos, -1),
                 coalesce(consignment_created_at::varchar, ''), coalesce(shipped_at::varchar, ''),
                 '2024-07-01 18:00:00') as row_id,
       created_at, timestamp '2024-07-01 18:00:00' as loaded_at, order_number, order_status,
       tax_id_hash, mobile_hash, email_hash, sku, installments, installment_amount, line_total, card_brand,
       order_total, order_discount, payment_at, issuer_code, authorization_code, issuer_status, request_token,
       payment_provider, payment_status, payment_amount, payment_entry_at, payment_status_detail, gift_mask,
       internal_coupon, cart_coupon, erp_codes, tracking_ids, invoice_series, consignment_created_at,
       consignment_codes, delivery_days, erp_messages, quantity, base_price, shop_code, vendor_login,
       invoice_numbers, commercial_name, sales_application, asb_id, delivery_status, order_type, region_code,
       consignment_status, business_date
from order_attributes
join line_products using (order_key)
join payment_outcome using (order_key)
join consignment_rollup using (order_key)
