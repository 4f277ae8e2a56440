WITH event_lines AS (
    SELECT DISTINCT run_id, line_no, line,
           regexp_extract(line, '^  (BEFORE|AFTER|UNPAID_FIX|ABNORMAL_FIX) ', 1) AS event
    FROM run_logs WHERE event <> ''
), pieces AS (
    SELECT *,
           regexp_extract(
               line, '(?s)^  \w+ sid=([0-9]{1,18})( server_id=.*?)?( package=.*)? date_renews='
                   || '(NULL|[-0-9: ]{19})$', ['sid', 'server', 'package', 'stamp']) AS listing,
           regexp_extract(
               line, '^  \w+ sid=([0-9]{1,18}) before=(.*) after=(.*)$',
               ['sid', 'old', 'new']) AS fix,
           CASE event WHEN 'BEFORE' THEN [listing['stamp'], 'NULL']
                      WHEN 'AFTER' THEN ['NULL', listing['stamp']]
                      ELSE [fix['old'], fix['new']] END AS stamps
    FROM event_lines
), judged AS (
    SELECT *, len(list_filter(stamps, lambda t: t = 'NULL' OR t >= '0001' AND len(t) = 19
                   AND strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t)) = 2
                  AS well_formed
    FROM pieces
)
SELECT run_id, line_no, event, well_formed,
       if(well_formed, try_cast(if(event LIKE '%FIX', fix['sid'], listing['sid']) AS BIGINT), NULL)
           AS service_id,
       if(well_formed AND listing['server'] <> '', listing['server'][12:], NULL) AS server_id,
       if(well_formed AND listing['package'] <> '', listing['package'][10:], NULL) AS package_name,
       if(well_formed, try_cast(stamps[1] AS TIMESTAMP), NULL) AS before_date,
       if(well_formed, try_cast(stamps[2] AS TIMESTAMP), NULL) AS after_date
FROM judged
