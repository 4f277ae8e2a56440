SELECT client_id, count(*) AS services, count(*) FILTER (shifted) AS extended,
       count(*) FILTER (unpaid_fixed OR abnormal_fixed) AS reset,
       count(*) FILTER (after_date < before_date) AS shortened,
       count(*) FILTER (after_date <= TIMESTAMP '2026-07-01'
                        AND coalesce(before_date > TIMESTAMP '2026-07-01', true)) AS newly_overdue,
       sum(coalesce(after_date::DATE - before_date::DATE, 0))::BIGINT AS net_days,
       min(after_date) AS next_renewal
FROM extended WHERE unpaid_fixed OR abnormal_fixed OR shifted
GROUP BY client_id
