SELECT package_id, currency, count(*) AS services, count(*) - count(free_days) AS unpriced,
       coalesce(sum(free_days), 0) AS cost
FROM (SELECT *, if(cycle_days > 0, price::DOUBLE * 7 / cycle_days, NULL) AS free_days FROM eligible)
GROUP BY package_id, currency
