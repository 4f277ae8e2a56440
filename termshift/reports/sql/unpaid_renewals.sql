SELECT service_id, invoice_id, client_id, currency, total, paid,
       (total - paid)::DECIMAL(18, 2) AS balance
FROM unpaid
