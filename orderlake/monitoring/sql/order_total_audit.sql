-- uses: order_headers, order_lines
select order_key, order_total, order_discount,
       count(pos) as lines,
       if(bool_and(line_total is not null), sum(line_total), null)::decimal(28, 2) as lines_total,
       (order_total::decimal(28, 2) + order_discount - lines_total)::decimal(28, 2) as gap,
       case when lines = 0 then 'no_lines' when gap is null then 'unknown' when gap = 0 then 'ok'
            else 'mismatch' end as verdict
from order_headers left join order_lines using (order_key)
group by 1, 2, 3
