SELECT service_id, package_id, date_renews AS before_date,
       date_renews - INTERVAL 3 DAY AS after_date
FROM eligible WHERE package_id NOT IN (3, 8)
