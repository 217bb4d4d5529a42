-- uses: order_headers
select order_key, business_date,
       unnest(['status', 'salesApplication', 'deliveryStatus', 'orderType', 'vendor', 'deliveryInfo', 'user',
               'paymentInfo', 'deliveryAddress', 'entries', 'paymentTransactions', 'consignments',
               'appliedCouponCodes']) as entity
from order_headers
