WITH counted AS (
    SELECT *, change_type = 'delete' AS deleted FROM user_info_change
    WHERE user_id IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM counted
    WINDOW history AS (PARTITION BY user_id ORDER BY changed_at)
    QUALIFY deleted OR lag(deleted, 1, true) OVER history
        OR lag((age, professional, city, sex)) OVER history IS DISTINCT FROM (age, professional, city, sex)
)
SELECT user_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to,
    age, professional, city, sex
FROM turns QUALIFY NOT deleted
