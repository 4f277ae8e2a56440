SELECT run_id, kind, count(*) AS total, count(DISTINCT service_id) AS distinct_services,
       count(b.date_last_renewed) AS fixable,
       if(count(s.id) > 0, count(*) FILTER (s.date_renews = b.date_last_renewed), NULL) AS matched
FROM before_images b LEFT JOIN services s ON s.id = b.service_id
WHERE kind IN ('unpaid', 'abnormal')
GROUP BY run_id, kind
