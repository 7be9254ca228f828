WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
per_day AS (SELECT CAST(timezone('UTC', CRASH_TS) AS DATE) AS day, count(*) AS crashes FROM cur WHERE CRASH_TS IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM per_day),
         generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)),
filled AS (SELECT days.day, coalesce(per_day.crashes, 0) AS crashes FROM days LEFT JOIN per_day USING (day))
SELECT day, CAST(crashes AS BIGINT) AS crashes,
       CAST(sum(crashes) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS avg_7d
FROM filled
