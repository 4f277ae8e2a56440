WITH paid_voids AS (
    SELECT client_id, currency, paid AS amount, coalesce(date_billed, '-infinity') AS billed_at,
           date_billed >= (SELECT min(date_added) FROM client_transactions) AS in_ledger
    FROM invoices WHERE status = 'void' AND paid > 0
),
-- As many voids stay without a credit as the voids from any one on outnumber the credits.
shortfalls AS (
    SELECT *,
           count(*) OVER (PARTITION BY client_id, currency, amount ORDER BY billed_at DESC)
           - (SELECT count(*) FROM credits c
              WHERE c.client_id = v.client_id AND c.amount = v.amount
                  AND c.currency IS NOT DISTINCT FROM v.currency AND c.date_added >= v.billed_at)
               AS shortfall
    FROM paid_voids v
),
accounts AS (
    SELECT client_id, currency, amount, count(*) AS voids, max(shortfall) AS missing,
           greatest(max(shortfall) FILTER (in_ledger), 0) AS missing_in_ledger
    FROM shortfalls GROUP BY ALL
)
SELECT client_id, currency, amount, voids,
       (amount * missing_in_ledger)::DECIMAL(28, 2) AS unrefunded,
       (amount * (missing - missing_in_ledger))::DECIMAL(28, 2) AS before_ledger
FROM accounts WHERE missing > 0
