SELECT service_id, count(*) AS requests, sum(shift_days)::BIGINT AS total_days,
       date_renews AS before_date, date_renews + to_days(sum(shift_days)::INTEGER) AS after_date
FROM reach WHERE run_mode = 2 GROUP BY service_id, date_renews
