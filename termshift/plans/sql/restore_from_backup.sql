SELECT table_name, kept + removed AS rows_before, kept AS rows_after, reverted AS rows_reverted,
       removed AS rows_removed, 0::BIGINT AS rows_unlike_input
FROM (
    SELECT 'services' AS table_name, count(*) AS kept, 0::BIGINT AS removed,
           (SELECT count(*) FROM extended WHERE after_date IS DISTINCT FROM before_date) AS reverted
    FROM services
    UNION ALL
    SELECT 'invoices', count(*), 0, (SELECT count(DISTINCT invoice_id) FROM unpaid) FROM invoices
    UNION ALL
    SELECT 'client_transactions', count(*), (SELECT count(*) FROM unpaid WHERE paid > 0), 0
    FROM client_transactions
)
