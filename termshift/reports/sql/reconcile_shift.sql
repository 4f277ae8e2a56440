SELECT run_id, kind, count(*) AS affected,
       if(count(id) > 0, count(*) FILTER (off_by = 0), NULL) AS matched,
       if(count(id) > 0, count(*) FILTER (off_by <> 0), NULL) AS mismatched,
       count(*) - count(off_by) AS unchecked
FROM (
    SELECT run_id, kind, s.id, s.date_renews::DATE - before_date::DATE - shift_days AS off_by
    FROM before_images LEFT JOIN services s ON s.id = service_id
    WHERE kind IN ('extend', 'compensate')
)
GROUP BY run_id, kind
