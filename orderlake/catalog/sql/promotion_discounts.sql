-- uses: current_rules
select rule_code,
       try_cast(regexp_extract(actions, '"value":(\{"BRL":)?(\d+)', 2) as bigint) as discount_amount,
       case when regexp_matches(actions, '"value":\d') then 'Percentil'
            when regexp_matches(actions, '"value":\{"BRL":\d') then 'Real'
            else 'na' end as discount_kind
from current_rules
