SELECT service_id, change_id AS last_change_id, changed_at, op = 'delete' AS deleted,
       if(deleted, NULL, l.status) AS status,
       if(deleted, NULL, l.date_renews) AS date_renews,
       if(deleted, NULL, l.date_last_renewed) AS date_last_renewed,
       if(deleted, NULL, l.date_canceled) AS date_canceled,
       (SELECT count(*) FROM changes c WHERE c.service_id = l.service_id) AS changes
FROM latest_changes l
