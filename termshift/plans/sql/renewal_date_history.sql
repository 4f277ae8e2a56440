WITH states AS (
    SELECT id AS service_id, NULL::BIGINT AS change_id, TIMESTAMP '2026-07-01' AS dated,
           true AS present, date_renews
    FROM services
    UNION ALL
    SELECT service_id, change_id, changed_at, op <> 'delete', date_renews FROM changes
), marked AS (
    SELECT *, row_number() OVER w AS n, lead(dated) OVER w AS next_dated,
           present AND NOT (lag(present, 1, false) OVER w
                            AND lag(date_renews) OVER w IS NOT DISTINCT FROM date_renews) AS opens
    FROM states WINDOW w AS (PARTITION BY service_id ORDER BY change_id NULLS FIRST)
), versions AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY service_id ORDER BY n))::INTEGER AS version_no
    FROM marked
)
SELECT service_id, version_no, date_renews, first(dated ORDER BY n) AS valid_from,
       last(next_dated ORDER BY n) AS valid_to
FROM versions WHERE present GROUP BY service_id, version_no, date_renews
