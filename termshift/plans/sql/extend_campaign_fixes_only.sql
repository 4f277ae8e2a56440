SELECT service_id, if(unpaid_fixed, 'unpaid', 'abnormal') AS reason, before_date,
       date_last_renewed AS after_date
FROM extended WHERE unpaid_fixed OR abnormal_fixed
