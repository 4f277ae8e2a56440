WITH pieces AS (
    SELECT run_id, line_no, unnest(regexp_extract(
        line, '(?s)^  (BEFORE|AFTER) sid=([0-9]{1,18})(?: .*)? date_renews=(NULL|[-0-9: ]{19})$',
        ['event', 'sid', 'stamp']))
    FROM run_logs
), used AS (
    SELECT run_id, line_no, event, try_cast(sid AS BIGINT) AS service_id,
           try_cast(stamp AS TIMESTAMP) AS dated
    FROM pieces
    WHERE stamp = 'NULL' OR stamp >= '0001' AND strftime(dated, '%Y-%m-%d %H:%M:%S') = stamp
)
SELECT run_id, service_id,
       if(count(DISTINCT event) = 2, 'both', lower(min(event)) || '_only') AS pairing,
       first(dated ORDER BY line_no) FILTER (event = 'BEFORE') AS before_date,
       first(dated ORDER BY line_no) FILTER (event = 'AFTER') AS after_date,
       (after_date::DATE - before_date::DATE)::INTEGER AS moved_days
FROM used GROUP BY run_id, service_id
