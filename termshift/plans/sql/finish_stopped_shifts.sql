WITH newest AS (
    SELECT * FROM shift_images WHERE shift_days IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id ORDER BY taken_at DESC, run_id DESC, kind = 'extend' DESC) = 1
)
SELECT service_id, run_id,
       CASE WHEN s.id IS NULL THEN 'missing'
            WHEN before_date IS NULL THEN 'no_date'
            WHEN date_renews = target THEN 'already_done'
            WHEN date_renews = before_date THEN 'finished'
            ELSE 'conflict' END AS outcome,
       if(outcome = 'finished', target, date_renews) AS after_date
FROM newest LEFT JOIN services s ON s.id = service_id
WHERE run_id NOT IN (SELECT run_id FROM run_logs WHERE line = '=== END ===')
