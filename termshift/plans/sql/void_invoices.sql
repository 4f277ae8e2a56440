SELECT id AS invoice_id, if(voided_now, 'void', status) AS status, total, paid, voided_now
FROM (SELECT *, id IN (SELECT invoice_id FROM unpaid) AS voided_now FROM invoices)
