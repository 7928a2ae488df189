-- Longest run of consecutive paid calendar months per member, and the month it ends.
WITH d AS (SELECT DISTINCT id, rtrim(month_year) AS m, member_id, lower(rtrim(status)) AS s FROM monthly_contributions),
     pm AS (SELECT DISTINCT member_id, m, CAST(substr(m, 1, 4) AS INTEGER) * 12 + CAST(substr(m, 6, 2) AS INTEGER) - 1 AS mi
            FROM d WHERE s = 'paid' AND regexp_full_match(m, '[0-9]{4}-(0[1-9]|1[0-2])')),
     g AS (SELECT member_id, m, mi, mi - row_number() OVER (PARTITION BY member_id ORDER BY mi) AS grp FROM pm),
     runs AS (SELECT member_id, count(*) AS len, max(mi) AS end_mi, max(m) AS end_m FROM g GROUP BY member_id, grp),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY len DESC, end_mi DESC) AS k FROM runs)
SELECT member_id, CAST(len AS INTEGER) AS longest_streak, end_m AS streak_end FROM ranked WHERE k = 1
