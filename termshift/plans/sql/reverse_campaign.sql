SELECT 'services' AS table_name, e.service_id AS row_id,
       CASE WHEN m.id IS NULL THEN 'deleted'
            WHEN m.last_change_id IS NULL OR m.date_renews = e.after_date THEN 'reverted'
            ELSE 'kept' END AS outcome,
       if(outcome = 'reverted', e.before_date, m.date_renews) AS date_renews
FROM extended e LEFT JOIN merged_services m ON m.id = e.service_id
WHERE unpaid_fixed OR abnormal_fixed OR shifted
UNION ALL BY NAME
SELECT DISTINCT 'invoices' AS table_name, invoice_id AS row_id, 'reopened' AS outcome FROM unpaid
UNION ALL BY NAME
SELECT 'client_transactions' AS table_name, 'withdrawn' AS outcome, client_id, paid AS amount,
       currency
FROM unpaid WHERE paid > 0
