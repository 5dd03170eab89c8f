WITH filters AS (
    SELECT task_id, unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest(['age', 'professionals', 'cities', 'sex', 'keywords', 'categories']) AS filter_name,
        unnest([start_age NOTNULL AND end_age NOTNULL, professionals NOTNULL, cities NOTNULL, sexes NOTNULL,
            keywords NOTNULL, category_ids NOTNULL]) AS active
    FROM valid_tasks
)
SELECT task_id, position, filter_name, active, count(session_id) AS candidates,
    count(*) FILTER (passed[position]) AS passed_alone,
    count(*) FILTER (list_bool_and(passed[:position])) AS passed_so_far
FROM filters LEFT JOIN candidates USING (task_id) GROUP BY task_id, position, filter_name, active
