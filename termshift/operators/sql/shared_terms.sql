-- Terms that the statements have in common, for the standing campaign.
WITH
keyword_packages AS (
    SELECT DISTINCT package_id FROM package_names WHERE lower(name) LIKE '%slc%'
),
english_names AS (
    SELECT package_id, name AS package_name FROM package_names WHERE lang = 'en_us'
),
offers AS (
    SELECT pp.id AS pricing_id, pp.package_id, p.term, p.period, p.price, p.currency,
           p.id IS NOT NULL AS has_plan,
           pp.package_id IN (SELECT package_id FROM keyword_packages) AS has_keyword,
           p.term::BIGINT * CASE p.period
               WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 WHEN 'year' THEN 365
           END AS cycle_days,
           CASE WHEN p.period IN ('day', 'week', 'month', 'year') THEN cycle_days + 30
                WHEN has_plan THEN 60 END AS limit_days
    FROM package_pricing pp LEFT JOIN pricings p ON p.id = pp.pricing_id
),
subscriptions AS (
    SELECT id AS service_id, * EXCLUDE (id),
           date_diff('day', date_last_renewed::DATE, date_renews::DATE)::INTEGER AS gap_days
    FROM services LEFT JOIN offers USING (pricing_id)
),
active AS (
    SELECT * FROM subscriptions WHERE status = 'active'
),
in_scope AS (
    SELECT * FROM active WHERE has_keyword
),
eligible AS (
    SELECT * FROM in_scope
    WHERE date_renews IS NOT NULL AND coalesce(date_canceled > TIMESTAMP '2026-07-01', true)
),
open_links AS (
    SELECT a.service_id, a.client_id, a.has_keyword, l.invoice_id, i.client_id AS billed_to,
           i.currency, i.total, i.paid, i.date_due
    FROM service_invoices l JOIN active a USING (service_id) JOIN invoices i ON i.id = l.invoice_id
    WHERE l.type = 'renewal' AND i.status = 'active' AND i.paid < i.total
),
unpaid AS (
    SELECT * FROM open_links WHERE has_keyword
),
extension AS (
    SELECT service_id, client_id, package_id, date_last_renewed, date_renews AS before_date,
           service_id IN (SELECT service_id FROM unpaid) AND date_last_renewed IS NOT NULL
               AS unpaid_fixed,
           limit_days, date_canceled
    FROM in_scope
),
extended AS (
    SELECT *,
           if(unpaid_fixed, date_last_renewed, before_date) AS after_unpaid,
           coalesce(after_unpaid::DATE - date_last_renewed::DATE > limit_days, false)
               AS abnormal_fixed,
           if(abnormal_fixed, date_last_renewed, after_unpaid) AS after_fixes,
           after_fixes IS NOT NULL AND coalesce(date_canceled > TIMESTAMP '2026-07-01', true)
               AS shifted,
           if(shifted, after_fixes + INTERVAL 7 DAY, after_fixes) AS after_date
    FROM extension
),
server_fields AS (
    SELECT service_id, value AS server_id,
           try_cast(regexp_extract(
               value, '^[ \t\n\v\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1
           ) AS DOUBLE) AS leading_number,
           if(value IS NULL, NULL, coalesce(leading_number, 0)) AS server_number
    FROM service_fields WHERE key = 'server_id'
),
server_hits AS (
    SELECT * FROM server_fields JOIN in_scope USING (service_id)
    WHERE server_number BETWEEN 0 AND 12
),
answers AS (
    SELECT request_id, requested_at,
           trim(coalesce(COLUMNS(* EXCLUDE (request_id, requested_at)), ''), ' ' || chr(9)) AS "\0"
    FROM campaign_requests
),
request_packages AS (
    SELECT DISTINCT request_id, package_id,
           run_mode = '1' AND list_contains(list_transform(list_filter(
               string_split(exclude_ids, ','),
               lambda item: regexp_full_match(item, '[ \t]*[0-9]{1,18}[ \t]*')
           ), lambda item: regexp_extract(item, '[0-9]+')::BIGINT), package_id) AS is_excluded
    FROM answers JOIN package_names
        ON lower(name) LIKE '%' || lower(if(keyword = '', 'SLC', keyword)) || '%'
),
verdicts AS (
    SELECT *, CASE
        WHEN run_mode NOT IN ('1', '2') THEN 'bad_mode'
        WHEN run_mode = '2' AND NOT (
            regexp_full_match(sid_min, '[0-9]{1,18}') AND regexp_full_match(sid_max, '[0-9]{1,18}')
            AND try_cast(sid_min AS BIGINT) <= try_cast(sid_max AS BIGINT)) THEN 'bad_range'
        WHEN packages IS NULL THEN 'no_packages'
        WHEN packages = 0 THEN 'all_excluded'
        WHEN NOT regexp_full_match(shift_days, '-?[1-9][0-9]{0,3}') THEN 'bad_days'
        WHEN confirm NOT IN ('', 'y', 'Y') THEN 'declined'
        ELSE 'ok' END AS verdict
    FROM answers LEFT JOIN (
        SELECT request_id, count(*) FILTER (NOT is_excluded) AS packages
        FROM request_packages GROUP BY request_id
    ) USING (request_id)
),
accepted AS (
    SELECT request_id, requested_at, try_cast(run_mode AS INTEGER) AS run_mode,
           try_cast(shift_days AS INTEGER) AS shift_days,
           try_cast(sid_min AS BIGINT) AS sid_min, try_cast(sid_max AS BIGINT) AS sid_max
    FROM verdicts WHERE verdict = 'ok'
),
reach AS (
    SELECT DISTINCT request_id, run_mode, shift_days, service_id, client_id, date_renews
    FROM accepted JOIN request_packages USING (request_id) JOIN active USING (package_id)
        LEFT JOIN server_fields USING (service_id)
    WHERE NOT is_excluded AND if(run_mode = 2, server_number BETWEEN sid_min AND sid_max,
        date_renews IS NOT NULL AND coalesce(date_canceled > requested_at, true))
),
credits AS (
    SELECT * FROM client_transactions
    WHERE type = 'other' AND transaction_type_id = 4 AND status = 'approved'
),
shift_images AS (
    SELECT DISTINCT *, before_date + to_days(shift_days) AS target
    FROM before_images WHERE kind IN ('extend', 'compensate')
),
changes AS (
    SELECT DISTINCT * FROM service_changes
),
latest_changes AS (
    SELECT * FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY service_id)
),
merged_services AS (
    SELECT *, NULL::BIGINT AS last_change_id FROM services
    WHERE id NOT IN (SELECT service_id FROM changes)
    UNION ALL
    SELECT service_id, client_id, pricing_id, status, date_added, date_renews, date_last_renewed,
           date_canceled, change_id
    FROM latest_changes WHERE op <> 'delete'
)
