SELECT event, service_id, invoice_id, balance, package_name, before_date, after_date
FROM (
    SELECT 'UNPAID' AS event, service_id, invoice_id, (total - paid)::DECIMAL(18, 2) AS balance
    FROM unpaid
    UNION ALL BY NAME
    SELECT 'UNPAID_FIX' AS event, service_id, before_date, after_unpaid AS after_date
    FROM unpaid JOIN extended USING (service_id)
    UNION ALL BY NAME
    SELECT 'ABNORMAL' AS event, service_id, after_unpaid AS before_date
    FROM extended WHERE abnormal_fixed
    UNION ALL BY NAME
    SELECT 'ABNORMAL_FIX' AS event, service_id, after_unpaid AS before_date,
           after_fixes AS after_date
    FROM extended WHERE abnormal_fixed
    UNION ALL BY NAME
    SELECT 'BEFORE' AS event, service_id, package_name, after_fixes AS before_date
    FROM extended JOIN english_names USING (package_id) WHERE shifted
    UNION ALL BY NAME
    SELECT 'AFTER' AS event, service_id, package_name, after_date
    FROM extended JOIN english_names USING (package_id) WHERE shifted
)
