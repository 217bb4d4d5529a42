select rule_code, coalesce(conditions, '') as conditions, coalesce(actions, '') as actions
from promotion_rules
qualify row_number() over (partition by rule_code order by fetched_at desc, record_id desc) = 1
