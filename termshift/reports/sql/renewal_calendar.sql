SELECT renewal_day, sum(old)::BIGINT AS due_before, sum(new)::BIGINT AS due_after,
       (sum(sum(old - new)) OVER (ORDER BY renewal_day))::BIGINT AS deferred
FROM (
    SELECT date_renews::DATE AS renewal_day, 1 AS old, 0 AS new FROM eligible
    UNION ALL
    SELECT date_renews::DATE + 7, 0, 1 FROM eligible
)
GROUP BY renewal_day
