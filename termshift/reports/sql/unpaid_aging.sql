SELECT currency,
       CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age > 0 THEN '1-30' WHEN age <= 0 THEN 'not_due' ELSE 'unknown' END AS age_band,
       count(*) AS invoices, count(DISTINCT client_id) AS debtors,
       sum(i.paid)::DECIMAL(28, 2) AS paid, sum(total - i.paid)::DECIMAL(28, 2) AS balance
FROM (SELECT *, DATE '2026-07-01' - date_due::DATE AS age FROM invoices) i
WHERE id IN (SELECT invoice_id FROM unpaid)
GROUP BY currency, age_band
