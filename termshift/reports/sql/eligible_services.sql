SELECT service_id, client_id, package_id, before_date, after_date,
       before_date IS NOT NULL AS eligible_at_start
FROM extended WHERE shifted
