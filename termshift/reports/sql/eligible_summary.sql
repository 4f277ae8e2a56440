SELECT package_id, count(*) AS services, min(date_renews) AS earliest, max(date_renews) AS latest
FROM eligible GROUP BY ROLLUP (package_id)
