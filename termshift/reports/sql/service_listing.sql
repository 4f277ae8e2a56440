SELECT row_number() OVER (ORDER BY date_renews, service_id, package_name NULLS FIRST)
           AS list_position,
       service_id, package_name, date_renews
FROM eligible JOIN english_names USING (package_id)
