WITH sized AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS size FROM reach)
SELECT a.request_id AS request_a, b.request_id AS request_b, count(*) AS shared_services,
       count(*) / (a.size + b.size - count(*)) AS overlap,
       a.shift_days + b.shift_days AS combined_days
FROM sized a JOIN sized b ON a.service_id = b.service_id AND a.request_id < b.request_id
GROUP BY a.request_id, b.request_id, a.size, b.size, combined_days
