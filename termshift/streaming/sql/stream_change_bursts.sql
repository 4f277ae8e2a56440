WITH marked AS (
    SELECT *, coalesce(changed_at > lag(changed_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM changes WINDOW w AS (PARTITION BY service_id ORDER BY changed_at, change_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY service_id ORDER BY changed_at, change_id) AS burst
    FROM marked
)
SELECT service_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes,
       count(DISTINCT date_renews) AS renewal_dates
FROM numbered GROUP BY service_id, burst HAVING count(*) >= 3
