SELECT (SELECT count(*) FROM keyword_packages) AS packages,
       (SELECT count(*) FROM eligible) AS eligible_at_start,
       (SELECT count(*) FROM unpaid) AS unpaid_links,
       (SELECT count(*) FROM unpaid WHERE paid > 0) AS refunds,
       (SELECT count(DISTINCT invoice_id) FROM unpaid) AS invoices_voided,
       (SELECT sum(if(after_unpaid = date_last_renewed, 1, 0))::BIGINT
        FROM unpaid JOIN extended USING (service_id)) AS unpaid_verified,
       count(*) FILTER (abnormal_fixed) AS abnormal,
       (sum(if(after_fixes = date_last_renewed, 1, 0)) FILTER (abnormal_fixed))::BIGINT
           AS abnormal_verified,
       count(*) FILTER (e.shifted) AS shifted,
       (sum(if(after_date::DATE - after_fixes::DATE = 7, 1, 0)) FILTER (e.shifted))::BIGINT
           AS matched,
       (sum(if(after_date::DATE - after_fixes::DATE = 7, 0, 1)) FILTER (e.shifted))::BIGINT
           AS mismatched,
       min(after_fixes) FILTER (e.shifted) AS earliest_before,
       max(after_fixes) FILTER (e.shifted) AS latest_before,
       min(after_date) FILTER (e.shifted) AS earliest_after,
       max(after_date) FILTER (e.shifted) AS latest_after
FROM extended e
