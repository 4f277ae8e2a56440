SELECT change_id, service_id, changed_at,
       (date_renews::DATE - date_last_renewed::DATE)::INTEGER AS gap_days, limit_days
FROM changes JOIN offers USING (pricing_id)
WHERE op <> 'delete' AND status = 'active' AND gap_days > limit_days
