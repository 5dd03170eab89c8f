WITH
-- Raw actions, with their valid date and time, their non-empty session id and keyword, and the ids of their lists.
actions AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS valid_date,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS valid_time,
        nullif(session_id, '') AS session,
        nullif(search_keyword, '') AS keyword,
        [t::BIGINT FOR t IN string_split(coalesce(order_category_ids, ''), ',') IF regexp_full_match(t, '\d{1,18}')]
            AS ordered_categories,
        [t::BIGINT FOR t IN string_split(coalesce(order_product_ids, ''), ',') IF regexp_full_match(t, '\d{1,18}')]
            AS ordered_products,
        [t::BIGINT FOR t IN string_split(coalesce(pay_category_ids, ''), ',') IF regexp_full_match(t, '\d{1,18}')]
            AS paid_categories,
        [t::BIGINT FOR t IN string_split(coalesce(pay_product_ids, ''), ',') IF regexp_full_match(t, '\d{1,18}')]
            AS paid_products
    FROM user_visit_action
),
timed_actions AS (SELECT * FROM actions WHERE session IS NOT NULL AND valid_time IS NOT NULL),
page_views AS (
    SELECT session, valid_date, valid_time, page_id,
        row_number() OVER (PARTITION BY session ORDER BY valid_time, page_id) AS step
    FROM timed_actions WHERE page_id IS NOT NULL
),
product_links AS (
    SELECT source, target, count(*) AS weight
    FROM (
        SELECT lag(click_product_id) OVER (PARTITION BY session ORDER BY valid_time, click_product_id) AS source,
            click_product_id AS target
        FROM timed_actions WHERE click_product_id IS NOT NULL
    )
    WHERE source != target GROUP BY ALL
),
sessions AS (
    SELECT
        session AS session_id,
        min(user_id) AS user_id,
        coalesce(string_agg(DISTINCT keyword, ',' ORDER BY keyword), '') AS search_keywords,
        coalesce(array_to_string(list_sort(list_distinct(list(click_category_id))), ','), '') AS click_category_ids,
        min(valid_time) AS start_time,
        max(valid_time) AS end_time,
        date_diff('second', min(valid_time), max(valid_time)) AS visit_length,
        count(*) AS step_length,
        bool_or(len(paid_products) > 0) AS paid
    FROM actions WHERE session IS NOT NULL GROUP BY session
),
profiled_sessions AS (
    SELECT session_id, user_id, visit_length, step_length, age, professional, city, sex
    FROM sessions JOIN user_info USING (user_id)
),
-- The buckets with their inclusive bounds.
buckets (position, measure, bucket, low, high) AS (
    VALUES
        (1, 'visit_length', '1s_3s', 1, 3), (2, 'visit_length', '4s_6s', 4, 6), (3, 'visit_length', '7s_9s', 7, 9),
        (4, 'visit_length', '10s_30s', 10, 30), (5, 'visit_length', '30s_60s', 31, 60),
        (6, 'visit_length', '1m_3m', 61, 180), (7, 'visit_length', '3m_10m', 181, 600),
        (8, 'visit_length', '10m_30m', 601, 1800), (9, 'visit_length', '30m', 1801, 1e18),
        (10, 'step_length', '1_3', 1, 3), (11, 'step_length', '4_6', 4, 6), (12, 'step_length', '7_9', 7, 9),
        (13, 'step_length', '10_30', 10, 30), (14, 'step_length', '30_60', 31, 60), (15, 'step_length', '60', 61, 1e18)
),
task_requests AS (
    SELECT task_id, coalesce(try_cast(task_param AS JSON), try_cast(replace(task_param, '''', '"') AS JSON)) AS request,
        ['startDate', 'endDate', 'startAge', 'endAge', 'professionals', 'cities', 'sex', 'keywords', 'categoryIds',
            'targetPageFlow'] AS keys
    FROM analysis_task
),
task_values AS (
    SELECT task_id, [nullif(json_extract_string(request, '$.' || k || '[0]'), '') FOR k IN keys] AS given,
        [nullif([t FOR t IN string_split(v, ',') IF t != ''], []) FOR v IN given] AS lists
    FROM task_requests
    WHERE json_type(request) = 'OBJECT'
        AND list_bool_and([coalesce(json_type(request, '$.' || k), 'NULL') IN ('ARRAY', 'NULL') FOR k IN keys])
),
valid_tasks AS (
    SELECT task_id, try_cast(given[1] AS DATE) AS start_date, try_cast(given[2] AS DATE) AS end_date,
        try_cast(given[3] AS INTEGER) AS start_age, try_cast(given[4] AS INTEGER) AS end_age,
        lists[5] AS professionals, lists[6] AS cities, lists[7] AS sexes, lists[8] AS keywords,
        lists[9] AS category_ids, lists[10] AS page_flow
    FROM task_values
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
        AND list_bool_and([regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001' FOR v IN given[1:2]])
        AND list_bool_and([v IS NULL OR regexp_full_match(v, '-?\d{1,9}') FOR v IN given[3:4]])
),
first_task AS (SELECT * FROM valid_tasks ORDER BY task_id LIMIT 1),
task_sessions AS (
    SELECT task_id, session AS session_id, min(user_id) AS user_id,
        date_diff('second', min(valid_time), max(valid_time)) AS visit_length, count(*) AS step_length,
        bool_or(keywords IS NULL OR list_has_any(string_split(keyword, ','), keywords)) AS has_keyword,
        bool_or(category_ids IS NULL OR list_contains(category_ids, click_category_id::VARCHAR)) AS has_category
    FROM valid_tasks JOIN actions ON valid_date BETWEEN start_date AND end_date
    WHERE session IS NOT NULL GROUP BY task_id, session
),
-- Each task's sessions with each profile row of their user, and whether the pair passes each of the six filters.
candidates AS (
    SELECT task_id, session_id, user_id, visit_length, step_length, age, professional, city, sex,
        [coalesce(passes, false) FOR passes IN [
            start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age,
            professionals IS NULL OR list_has_any(string_split(professional, ','), professionals),
            cities IS NULL OR list_has_any(string_split(city, ','), cities),
            sexes IS NULL OR list_has_any(string_split(sex, ','), sexes),
            has_keyword,
            has_category
        ]] AS passed
    FROM task_sessions JOIN valid_tasks USING (task_id) JOIN user_info USING (user_id)
),
selections AS (SELECT * EXCLUDE (passed) FROM candidates WHERE list_bool_and(passed)),
message_bodies AS (
    SELECT DISTINCT message_id, received_at, try_cast(body AS JSON) AS sent FROM action_feed
),
message_fields AS (
    SELECT message_id, received_at,
        json_type(sent) = 'OBJECT'
            AND list_bool_and([coalesce(json_type(sent, '$.' || k), 'NULL') IN ('VARCHAR', 'NULL')
                FOR k IN ['date', 'session_id', 'action_time', 'search_keyword', 'order_category_ids',
                    'order_product_ids', 'pay_category_ids', 'pay_product_ids']])
            AND list_bool_and([coalesce(json_type(sent, '$.' || k), 'NULL') = 'NULL'
                OR json_type(sent, '$.' || k) IN ('BIGINT', 'UBIGINT') AND try_cast(sent ->> k AS BIGINT) IS NOT NULL
                FOR k IN ['user_id', 'page_id', 'click_category_id', 'click_product_id']]) AS well_formed,
        unnest(json_transform(if(well_formed, sent, '{}'), '{
            "date": "VARCHAR", "user_id": "BIGINT", "session_id": "VARCHAR", "page_id": "BIGINT",
            "action_time": "VARCHAR", "search_keyword": "VARCHAR", "click_category_id": "BIGINT",
            "click_product_id": "BIGINT", "order_category_ids": "VARCHAR", "order_product_ids": "VARCHAR",
            "pay_category_ids": "VARCHAR", "pay_product_ids": "VARCHAR"}'))
    FROM message_bodies
),
typed_messages AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS action_time
    ) FROM message_fields
),
-- Each feed message once, decoded, with the outcome of loading it.
messages AS (
    SELECT message_id,
        CASE WHEN well_formed IS NOT TRUE THEN 'malformed' WHEN date IS NULL THEN 'bad_date'
            WHEN nullif(session_id, '') IS NULL THEN 'no_session' ELSE 'loaded' END AS outcome,
        * EXCLUDE (message_id, well_formed)
    FROM typed_messages
),
archive_values AS (
    SELECT record_id, packed,
        [[piece[len(k) + 2:] FOR piece IN string_split(packed, '|') IF starts_with(piece, k || '=')][1]
            FOR k IN ['sessionid', 'searchKeywords', 'clickCategoryIds', 'visitLength', 'stepLength', 'age',
                'professional', 'city', 'sex']] AS texts,
        [CASE WHEN regexp_full_match(v, '-?\d{1,9}') THEN v::BIGINT END FOR v IN texts] AS numbers
    FROM session_archive
),
archived_sessions AS (
    SELECT record_id, texts[1] AS session_id, texts[2] AS search_keywords, texts[3] AS click_category_ids,
        numbers[4] AS visit_length, numbers[5] AS step_length, numbers[6]::INTEGER AS age,
        texts[7] AS professional, texts[8] AS city, texts[9] AS sex, packed
    FROM archive_values
),
-- Every set of sessions that some query counts into buckets. A row without a weight keeps an empty set in view.
session_sets (scope, task_id, date, visit_length, step_length, weight) AS NOT MATERIALIZED (
    SELECT 'task', task_id, NULL::DATE, visit_length, step_length, 1 FROM selections
    UNION ALL SELECT 'task', task_id, NULL, NULL, NULL, NULL FROM valid_tasks
    UNION ALL SELECT 'log', NULL, NULL, visit_length, step_length, 1 FROM sessions
    UNION ALL SELECT 'log', NULL, NULL, NULL, NULL, NULL
    UNION ALL SELECT 'day', NULL, valid_date, seconds, steps, 1
    FROM (
        SELECT valid_date, min(user_id) AS user_id, date_diff('second', min(valid_time), max(valid_time)) AS seconds,
            count(*) AS steps
        FROM actions WHERE session IS NOT NULL AND valid_date IS NOT NULL GROUP BY valid_date, session
    ) JOIN user_info USING (user_id)
    UNION ALL SELECT DISTINCT 'day', NULL, valid_date, NULL, NULL, NULL FROM actions WHERE valid_date IS NOT NULL
    UNION ALL SELECT 'archive', task_id, NULL, visit_length, step_length, 1
    FROM valid_tasks JOIN archived_sessions
        ON (start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age)
        AND (professionals IS NULL OR list_has_any(string_split(professional, ','), professionals))
        AND (cities IS NULL OR list_has_any(string_split(city, ','), cities))
        AND (sexes IS NULL OR list_has_any(string_split(sex, ','), sexes))
        AND (keywords IS NULL OR list_has_any(string_split(search_keywords, ','), keywords))
        AND (category_ids IS NULL OR list_has_any(string_split(click_category_ids, ','), category_ids))
    WHERE packed != ''
    UNION ALL SELECT 'archive', task_id, NULL, NULL, NULL, NULL FROM valid_tasks
),
-- printf rounds a double's exact value, but sends ties, which are the odd eighths, to the even digit.
bucket_counts AS NOT MATERIALIZED (
    SELECT scope, task_id, date, position, measure, bucket,
        count(weight) FILTER (if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high) AS sessions,
        count(weight) AS session_count,
        sessions / nullif(session_count, 0) AS share,
        if(share * 8 = floor(share * 8), round(share, 2), printf('%.2f', share)::DOUBLE) AS ratio
    FROM session_sets, buckets GROUP BY scope, task_id, date, position, measure, bucket
),
bucket_ratios AS NOT MATERIALIZED (
    PIVOT (SELECT *, measure || '_' || bucket || '_ratio' AS name FROM bucket_counts)
    ON name IN (
        'visit_length_1s_3s_ratio', 'visit_length_4s_6s_ratio', 'visit_length_7s_9s_ratio',
        'visit_length_10s_30s_ratio', 'visit_length_30s_60s_ratio', 'visit_length_1m_3m_ratio',
        'visit_length_3m_10m_ratio', 'visit_length_10m_30m_ratio', 'visit_length_30m_ratio',
        'step_length_1_3_ratio', 'step_length_4_6_ratio', 'step_length_7_9_ratio',
        'step_length_10_30_ratio', 'step_length_30_60_ratio', 'step_length_60_ratio'
    )
    USING first(ratio) GROUP BY scope, task_id, date, session_count
)
