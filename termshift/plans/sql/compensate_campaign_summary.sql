SELECT (SELECT count(*) FROM keyword_packages) AS packages,
       count(*) AS updated,
       count(DISTINCT service_id) AS distinct_services,
       sum(if(date_renews IS NULL, 0, 1))::BIGINT AS matched,
       sum(0)::BIGINT AS mismatched
FROM server_hits
