SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS last_logged_at, count(*) AS lines,
       count(*) FILTER (starts_with(line, '  BEFORE sid=')) AS before_lines,
       count(*) FILTER (starts_with(line, '  AFTER sid=')) AS after_lines,
       (arg_min(line[7:], line_no) FILTER (regexp_full_match(line, 'days: -?[0-9]{1,4}')))::INTEGER
           AS shift_days,
       CASE WHEN bool_or(line = '=== END ===') THEN 'finished'
            WHEN after_lines > 0 THEN 'stopped_after_update'
            ELSE 'stopped_unconfirmed' END AS outcome
FROM (SELECT DISTINCT * FROM run_logs)
GROUP BY run_id
