-- uses: stored_lines, stock_availability
with stock as (
    select sku, sum(sellable) as in_stock from stock_availability group by all
), sold as (
    select sku, sum(quantity) as units
    from stored_lines
    where business_date between '2024-06-01' and '2024-06-30'
    group by all
)
select sku,
       stock.sku is not null as stocked,
       coalesce(in_stock, 0)::bigint as sellable,
       coalesce(units, 0)::bigint as units_sold,
       case when units_sold <= 0 then null when sellable < 0 then 0 else 30 * sellable / units_sold end
           as cover_days
from stock full join sold using (sku)
