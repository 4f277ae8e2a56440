WITH RECURSIVE bills AS (
    SELECT date_renews + to_days(shift) AS billed_at, shift, price, currency, date_canceled,
           (term || ' ' || period)::INTERVAL AS cycle
    FROM (SELECT *, unnest([0, 7]) AS shift FROM eligible)
    WHERE cycle_days > 0 AND price IS NOT NULL
    UNION ALL
    SELECT * REPLACE (billed_at + cycle AS billed_at)
    FROM bills WHERE billed_at < TIMESTAMP '2027-07-01'
)
SELECT greatest(date_trunc('month', billed_at)::DATE, DATE '2026-07-01') AS month, currency,
       sum(if(shift = 0, price, 0))::DECIMAL(28, 2) AS billed_before,
       sum(if(shift = 7, price, 0))::DECIMAL(28, 2) AS billed_after
FROM bills WHERE billed_at < least(date_canceled, TIMESTAMP '2027-07-01')
GROUP BY month, currency
