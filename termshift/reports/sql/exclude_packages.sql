SELECT count(*) AS matched, count(kept) AS remaining,
       coalesce(string_agg(kept::VARCHAR, ',' ORDER BY kept), '') AS package_ids
FROM (SELECT if(package_id IN (3, 8, 9999), NULL, package_id) AS kept FROM keyword_packages)
