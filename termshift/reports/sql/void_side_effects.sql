SELECT DISTINCT invoice_id, service_id, client_id,
       CASE WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
            WHEN has_keyword IS NOT TRUE THEN 'other_package'
            WHEN date_last_renewed IS NULL THEN 'never_renewed' END AS reason,
       date_renews
FROM service_invoices JOIN subscriptions USING (service_id)
WHERE type = 'renewal' AND invoice_id IN (SELECT invoice_id FROM unpaid) AND reason IS NOT NULL
