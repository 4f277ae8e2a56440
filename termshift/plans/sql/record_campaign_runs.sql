WITH name_counts AS (SELECT package_id, count(*) AS names FROM english_names GROUP BY package_id),
scope AS (
    SELECT service_id, before_date, after_unpaid, abnormal_fixed, after_fixes,
           after_fixes IS NOT NULL AND coalesce(date_canceled > TIMESTAMP '2026-07-15', true)
               AS moved,
           if(moved, after_fixes + INTERVAL 7 DAY, after_fixes) AS after_date,
           coalesce(names, 0) AS listed
    FROM extended LEFT JOIN name_counts USING (package_id)
),
link_counts AS (SELECT service_id, count(*) AS links FROM unpaid GROUP BY service_id),
hit_counts AS (SELECT service_id, count(*) AS hits FROM server_hits GROUP BY service_id),
steps(run_no, kind, service_id, images, before_date, log_lines, after_date) AS (
    SELECT 1, 'unpaid', service_id, links, before_date, links, after_unpaid
    FROM scope JOIN link_counts USING (service_id)
    UNION ALL
    SELECT 1, 'abnormal', service_id, 1, after_unpaid, 1, after_fixes FROM scope WHERE abnormal_fixed
    UNION ALL
    SELECT 1, 'extend', service_id, 1, after_fixes, 2 * listed, after_date FROM scope WHERE moved
    UNION ALL
    SELECT 2 + earlier, 'compensate', service_id, hits, after_date + to_days(7 * earlier),
           hits * (listed + 1), after_date + to_days(7 * earlier + 7)
    FROM (SELECT *, unnest([0, 1]) AS earlier FROM scope JOIN hit_counts USING (service_id))
),
recorded AS (
    SELECT *, TIMESTAMP '2026-07-15' + to_hours(run_no - 1) AS taken_at, run_no + (
        SELECT coalesce(max(run_id), 0)
        FROM (SELECT run_id FROM before_images UNION ALL SELECT run_id FROM run_logs)) AS run_id
    FROM steps
),
repeats AS (
    SELECT service_id, kind, run_id,
           coalesce(before_date = lag(before_date) OVER w + INTERVAL 7 DAY, false) AS stacked
    FROM (
        SELECT service_id, kind, run_id, taken_at, before_date FROM shift_images WHERE shift_days = 7
        UNION ALL
        SELECT service_id, kind, run_id, taken_at, before_date FROM recorded
        WHERE kind IN ('extend', 'compensate'))
    WINDOW w AS (PARTITION BY service_id, kind ORDER BY taken_at, run_id)
    QUALIFY taken_at <= lag(taken_at) OVER w + INTERVAL 24 HOUR
)
SELECT run_no, kind, service_id, run_id, images, before_date, log_lines,
       if(log_lines > 0, date_trunc('second', after_date), NULL) AS logged_date, stacked
FROM recorded LEFT JOIN repeats USING (service_id, kind, run_id)
