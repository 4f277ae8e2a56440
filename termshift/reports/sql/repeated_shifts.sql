SELECT service_id, run_id, kind, lag(run_id) OVER w AS previous_run_id, shift_days,
       coalesce(before_date = lag(target) OVER w, false) AS stacked
FROM shift_images WHERE shift_days IS NOT NULL
WINDOW w AS (PARTITION BY service_id, kind, shift_days ORDER BY taken_at, run_id)
QUALIFY taken_at <= lag(taken_at) OVER w + INTERVAL 24 HOUR
