SELECT keyword, package_id, min(name) AS name
FROM (VALUES ('SLC'), ('s_c%16g'), ('ÉDITION')) keywords(keyword)
    JOIN package_names ON lower(name) LIKE '%' || lower(keyword) || '%'
GROUP BY keyword, package_id
