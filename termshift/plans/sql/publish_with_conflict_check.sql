SELECT e.service_id,
       CASE WHEN m.id IS NULL THEN 'deleted'
            WHEN (o.has_keyword AND m.status = 'active' AND m.date_renews IS NOT NULL
                  AND coalesce(m.date_canceled > TIMESTAMP '2026-07-01', true)) IS NOT TRUE
                THEN 'ineligible'
            WHEN m.date_renews <> e.date_renews THEN 'date_moved'
            ELSE 'applied' END AS outcome,
       e.date_renews + INTERVAL 7 DAY AS planned_date,
       if(outcome = 'applied', planned_date, m.date_renews) AS published_date
FROM eligible e
    LEFT JOIN merged_services m ON m.id = e.service_id
    LEFT JOIN offers o ON o.pricing_id = m.pricing_id
