WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
rows AS (SELECT CNTY_NAME, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month FROM cur WHERE CRASH_TS IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM rows),
grid AS (SELECT c.CNTY_NAME, m.month, (SELECT count(*) FROM rows r WHERE r.CNTY_NAME IS NOT DISTINCT FROM c.CNTY_NAME AND r.month = m.month) AS n
         FROM (SELECT DISTINCT CNTY_NAME FROM rows) c, months m),
pairs AS (SELECT *, lag(n) OVER (PARTITION BY CNTY_NAME ORDER BY month) AS p FROM grid)
SELECT CNTY_NAME, month, CAST(n AS BIGINT) AS crashes, CAST(p AS BIGINT) AS previous_crashes, CAST(n - p AS BIGINT) AS change,
       625 * (n - p) * (n - p) > 2401 * (n + p) AS significant
FROM pairs WHERE p IS NOT NULL
