WITH RECURSIVE steps AS (
    SELECT service_id, date_renews, 0::BIGINT AS cycles, date_renews AS next_renewal,
           (term || ' ' || period)::INTERVAL AS cycle
    FROM active
    WHERE cycle_days > 0 AND date_renews <= TIMESTAMP '2026-07-01'
        AND coalesce(date_canceled > TIMESTAMP '2026-07-01', true)
    UNION ALL
    SELECT service_id, date_renews, cycles + 1, next_renewal + cycle, cycle
    FROM steps WHERE next_renewal <= TIMESTAMP '2026-07-01'
)
SELECT * EXCLUDE (cycle) FROM steps WHERE next_renewal > TIMESTAMP '2026-07-01'
