SELECT invoice_id, currency, count(*) AS links, count(DISTINCT service_id) AS services,
       count(DISTINCT client_id) AS credited_clients, paid AS refund_once,
       sum(paid)::DECIMAL(28, 2) AS refund_per_link, (sum(paid) - paid)::DECIMAL(28, 2) AS excess
FROM unpaid WHERE paid > 0
GROUP BY invoice_id, currency, paid HAVING count(*) >= 2
