SELECT request_id, a.run_mode, count(service_id) AS services,
       count(DISTINCT client_id) AS reached_clients, min(date_renews) AS earliest,
       max(date_renews) AS latest
FROM accepted a LEFT JOIN reach USING (request_id)
GROUP BY request_id, a.run_mode
