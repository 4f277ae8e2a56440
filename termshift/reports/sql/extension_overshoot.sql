SELECT service_id, client_id, after_date,
       limit_days - (after_fixes::DATE - date_last_renewed::DATE) AS safe_days,
       (after_date::DATE - date_last_renewed::DATE)::INTEGER AS days_at_risk
FROM extended WHERE shifted AND safe_days BETWEEN 0 AND 6
