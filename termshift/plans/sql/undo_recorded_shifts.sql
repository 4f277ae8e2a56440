WITH steps AS (
    SELECT service_id, date_renews, before_date, row_number() OVER w AS n,
           coalesce(lag(before_date, 1, date_renews) OVER w = target, false) AS fits
    FROM shift_images JOIN services s ON s.id = service_id
    WINDOW w AS (PARTITION BY service_id ORDER BY taken_at DESC, run_id DESC, kind = 'extend' DESC)
), walked AS (
    SELECT *, bool_and(fits) OVER (PARTITION BY service_id ORDER BY n) AS is_undone FROM steps
)
SELECT service_id, count(*) AS images, count(*) FILTER (is_undone) AS undone,
       date_renews AS before_date,
       coalesce(arg_max(walked.before_date, n) FILTER (is_undone), date_renews) AS after_date
FROM walked GROUP BY service_id, date_renews
