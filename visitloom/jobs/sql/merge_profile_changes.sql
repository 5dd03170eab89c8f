WITH deciding AS (
    SELECT * FROM user_info_change WHERE user_id IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM user_info ANTI JOIN deciding USING (user_id)
UNION ALL
SELECT user_id, username, name, age, professional, city, sex FROM deciding WHERE change_type != 'delete'
