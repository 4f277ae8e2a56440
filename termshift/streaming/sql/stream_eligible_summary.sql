SELECT package_id, count(*) AS services, min(date_renews) AS earliest, max(date_renews) AS latest
FROM merged_services JOIN offers USING (pricing_id)
WHERE has_keyword AND status = 'active' AND date_renews IS NOT NULL
    AND coalesce(date_canceled > TIMESTAMP '2026-07-15', true)
GROUP BY package_id
