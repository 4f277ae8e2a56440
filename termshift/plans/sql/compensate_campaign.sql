SELECT service_id, selected, date_renews AS before_date,
       if(selected, date_renews + INTERVAL 7 DAY, date_renews) AS after_date
FROM (SELECT *, service_id IN (SELECT service_id FROM server_hits) AS selected FROM subscriptions)
