SELECT row_number() OVER (ORDER BY server_number, service_id, server_id, package_name NULLS FIRST)
           AS list_position,
       service_id, server_id, package_name, date_renews
FROM server_hits JOIN english_names USING (package_id)
