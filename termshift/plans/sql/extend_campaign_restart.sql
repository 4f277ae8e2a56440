SELECT 'services' AS table_name, service_id AS row_id, after_date AS date_renews
FROM extended WHERE after_date IS DISTINCT FROM before_date
UNION ALL BY NAME
SELECT DISTINCT 'invoices' AS table_name, invoice_id AS row_id FROM unpaid
UNION ALL BY NAME
SELECT 'client_transactions' AS table_name, client_id, paid AS amount, currency
FROM unpaid WHERE paid > 0
