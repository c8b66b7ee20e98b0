-- Events per published day of each week and category, against the calendar week before.
WITH daily AS (
    SELECT CAST(date_trunc('week', try_cast(run_date AS DATE)) AS DATE) AS week, run_date, category, cnt
    FROM curated_totals
    WHERE run_date IN (SELECT run_date FROM curated_markers)
      AND regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(run_date AS DATE) IS NOT NULL
), days AS (
    SELECT week, count(DISTINCT run_date) AS days FROM daily GROUP BY week
), sums AS (
    SELECT week, category, sum(cnt) AS cnt FROM daily GROUP BY week, category
), listed AS (
    SELECT week, category FROM sums UNION SELECT CAST(week + INTERVAL 7 DAY AS DATE), category FROM sums
), compared AS (
    SELECT l.week, l.category, d.days, coalesce(s.cnt, 0) AS cnt, coalesce(s.cnt, 0) / d.days AS daily_cnt,
           CASE WHEN pd.days IS NOT NULL THEN coalesce(p.cnt, 0) / pd.days END AS prev_daily_cnt
    FROM listed l JOIN days d ON d.week = l.week
    LEFT JOIN sums s ON s.week = l.week AND s.category IS NOT DISTINCT FROM l.category
    LEFT JOIN days pd ON pd.week = l.week - INTERVAL 7 DAY
    LEFT JOIN sums p ON p.week = l.week - INTERVAL 7 DAY AND p.category IS NOT DISTINCT FROM l.category
)
SELECT strftime(week, '%Y-%m-%d') AS week, category, CAST(days AS BIGINT) AS days, CAST(cnt AS BIGINT) AS cnt, daily_cnt, prev_daily_cnt,
       CASE WHEN prev_daily_cnt <> 0 THEN daily_cnt / prev_daily_cnt END AS ratio
FROM compared
