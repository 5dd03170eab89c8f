WITH closed AS (
    SELECT user_id FROM user_info_change WHERE user_id IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
),
traced AS (SELECT DISTINCT session FROM actions SEMI JOIN closed USING (user_id))
SELECT * FROM user_visit_action ANTI JOIN closed USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT * FROM user_visit_action ANTI JOIN traced ON session_id = session WHERE user_id IS NULL
