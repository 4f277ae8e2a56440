WITH keys AS (
    SELECT 'services.pricing_id' AS check_name, count(*) AS n,
           if(pricing_id IN (SELECT id FROM package_pricing), 0, n) AS failed
    FROM services GROUP BY pricing_id
    UNION ALL
    SELECT 'package_pricing.pricing_id', count(*) AS n,
           if(pricing_id IN (SELECT id FROM pricings), 0, n)
    FROM package_pricing GROUP BY pricing_id
    UNION ALL
    SELECT 'package_pricing.package_id', count(*) AS n,
           if(package_id IN (SELECT package_id FROM package_names), 0, n)
    FROM package_pricing GROUP BY package_id
    UNION ALL
    SELECT 'service_fields.service_id', count(*) AS n,
           if(service_id IN (SELECT id FROM services), 0, n)
    FROM service_fields GROUP BY service_id
    UNION ALL
    SELECT 'service_invoices.service_id', count(*) AS n,
           if(service_id IN (SELECT id FROM services), 0, n)
    FROM service_invoices GROUP BY service_id
    UNION ALL
    SELECT 'service_invoices.invoice_id', count(*) AS n,
           if(invoice_id IN (SELECT id FROM invoices), 0, n)
    FROM service_invoices GROUP BY invoice_id
    UNION ALL
    SELECT 'package_names.repeat', count(*) AS n, n - 1 FROM package_names GROUP BY package_id, lang
    UNION ALL
    SELECT 'service_fields.repeat', count(*) AS n, n - 1
    FROM service_fields GROUP BY service_id, key
    UNION ALL
    SELECT 'service_invoices.repeat', count(*) AS n, n - 1
    FROM service_invoices GROUP BY service_id, invoice_id, type
    UNION ALL
    SELECT unnest([
        'services.pricing_id', 'package_pricing.pricing_id', 'package_pricing.package_id',
        'service_fields.service_id', 'service_invoices.service_id', 'service_invoices.invoice_id',
        'package_names.repeat', 'service_fields.repeat', 'service_invoices.repeat']), 0, 0
)
SELECT check_name, sum(n)::BIGINT AS rows_checked, sum(failed)::BIGINT AS rows_failed,
       count(*) FILTER (failed > 0) AS keys_failed
FROM keys GROUP BY check_name
