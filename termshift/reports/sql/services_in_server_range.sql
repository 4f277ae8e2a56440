SELECT service_id, server_id, server_number, date_renews FROM server_hits
