WITH unlisted AS (
    SELECT run_id, service_id FROM shift_images
    EXCEPT
    SELECT run_id, try_cast(regexp_extract(line, '^  BEFORE sid=([0-9]{1,18}) ', 1) AS BIGINT)
    FROM run_logs
)
SELECT run_id, service_id, package_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM run_logs) THEN 'no_log'
            WHEN package_id IS NULL THEN 'unknown_package'
            WHEN package_id NOT IN (SELECT package_id FROM english_names) THEN 'no_english_name'
            ELSE 'line_lost' END AS cause
FROM unlisted LEFT JOIN subscriptions USING (service_id)
