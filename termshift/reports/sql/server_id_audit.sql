SELECT service_id,
       CASE WHEN count(server_id) = 0 THEN 'missing'
            WHEN count(DISTINCT server_number) > 1 THEN 'conflicting'
            WHEN count(leading_number) < count(server_id) THEN 'not_numeric'
            WHEN NOT bool_and(regexp_full_match(server_id, '[0-9]+')) THEN 'untidy'
            WHEN count(f.service_id) > 1 THEN 'repeated' END AS problem,
       count(f.service_id) AS field_rows, min(server_number) AS lowest,
       max(server_number) AS highest
FROM active LEFT JOIN server_fields f USING (service_id)
GROUP BY service_id HAVING problem IS NOT NULL
