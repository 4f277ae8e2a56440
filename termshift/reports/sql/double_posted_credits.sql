WITH marked AS (
    SELECT *, coalesce(date_added > lag(date_added) OVER w + INTERVAL 1 HOUR, true) AS opens
    FROM credits WHERE amount > 0
    WINDOW w AS (PARTITION BY client_id, amount, currency ORDER BY date_added, id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY client_id, amount, currency ORDER BY date_added, id) AS series
    FROM marked
)
SELECT min(id) FILTER (opens) AS first_id, client_id, amount, currency,
       min(date_added) AS first_at, max(date_added) AS last_at, count(*) AS postings,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess
FROM numbered GROUP BY client_id, amount, currency, series HAVING count(*) >= 2
