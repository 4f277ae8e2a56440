SELECT service_id, package_id,
       CASE WHEN package_id IS NULL THEN 'unknown_pricing'
            WHEN NOT has_keyword THEN 'other_package'
            WHEN status IS DISTINCT FROM 'active' THEN 'not_active'
            WHEN date_renews IS NULL THEN 'no_renewal_date'
            WHEN date_canceled <= TIMESTAMP '2026-07-01' THEN 'canceled'
            WHEN package_id NOT IN (SELECT package_id FROM english_names) THEN 'eligible_unlisted'
            ELSE 'eligible' END AS reason
FROM subscriptions
