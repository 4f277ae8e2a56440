SELECT date_trunc('hour', date_added) AS hour_start, currency, count(*) AS credits,
       sum(c.amount)::DECIMAL(28, 2) AS amount, max(c.amount) AS largest
FROM credits c GROUP BY hour_start, currency
