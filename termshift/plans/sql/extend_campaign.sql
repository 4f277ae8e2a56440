SELECT s.id AS service_id, s.date_renews AS before_date,
       if(e.service_id IS NULL, s.date_renews, e.after_date) AS after_date,
       coalesce(unpaid_fixed, false) AS unpaid_fixed,
       coalesce(abnormal_fixed, false) AS abnormal_fixed,
       coalesce(shifted, false) AS shifted
FROM services s LEFT JOIN extended e ON e.service_id = s.id
