SELECT event,
       row_number() OVER (
           PARTITION BY event
           ORDER BY server_number, service_id, server_id, package_name NULLS FIRST
       ) AS list_position,
       service_id, server_id, package_name, date_renews
FROM (
    SELECT 'BEFORE' AS event, server_number, service_id, server_id, package_name, date_renews
    FROM server_hits JOIN english_names USING (package_id)
    UNION ALL
    SELECT 'AFTER', server_number, service_id, server_id, NULL, date_renews + INTERVAL 7 DAY
    FROM server_hits
)
