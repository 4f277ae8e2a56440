SELECT if(a.period IN ('day', 'week', 'month', 'year'), a.period, 'other') AS period,
       tolerance_days, count(*) AS services,
       count(*) FILTER (gap_days > limit_days - 30 + tolerance_days) AS flagged,
       sum(if(gap_days > limit_days - 30 + tolerance_days, gap_days, 0))::BIGINT AS days_lost
FROM (SELECT *, unnest([0, 7, 15, 30, 60, 90]) AS tolerance_days FROM active) a
WHERE has_plan AND gap_days IS NOT NULL
GROUP BY 1, 2
