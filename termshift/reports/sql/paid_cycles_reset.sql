WITH latest AS (
    SELECT l.service_id, l.invoice_id, i.currency, i.total, i.paid
    FROM service_invoices l JOIN invoices i ON i.id = l.invoice_id
    WHERE l.type = 'renewal' AND i.status = 'active' AND i.date_billed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.service_id ORDER BY date_billed DESC, id DESC) = 1
)
SELECT service_id, client_id, if(unpaid_fixed, 'unpaid', 'abnormal') AS reason, invoice_id,
       currency, paid
FROM extended JOIN latest USING (service_id)
WHERE (unpaid_fixed OR abnormal_fixed) AND paid >= total AND paid > 0
    AND coalesce(before_date > date_last_renewed AND before_date > after_date, true)
    AND coalesce(date_canceled > TIMESTAMP '2026-07-01' AND date_canceled > after_date, true)
