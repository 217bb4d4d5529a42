-- uses: price_rows
select * from price_rows qualify rank() over (partition by product_key order by priority desc nulls last) = 1
