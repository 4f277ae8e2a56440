WITH refunds AS (
    SELECT DISTINCT invoice_id, billed_to AS client_id, currency, paid AS amount
    FROM unpaid WHERE paid > 0
), totals AS (
    SELECT client_id, currency, sum(amount)::DECIMAL(28, 2) AS client_credits
    FROM (FROM credits UNION ALL BY NAME FROM refunds) GROUP BY client_id, currency
)
SELECT r.*, t.client_credits
FROM refunds r JOIN totals t
    ON t.client_id = r.client_id AND t.currency IS NOT DISTINCT FROM r.currency
