SELECT service_id, date_last_renewed, date_renews, gap_days, limit_days, period, term
FROM in_scope WHERE gap_days > limit_days
