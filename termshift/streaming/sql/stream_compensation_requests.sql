SELECT request_id, service_id, shift_days,
       date_renews + to_days((sum(shift_days) OVER (PARTITION BY service_id))::INTEGER)
           AS final_date
FROM reach WHERE run_mode = 2
