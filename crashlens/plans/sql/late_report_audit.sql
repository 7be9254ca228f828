WITH rows AS (SELECT DISTINCT * FROM crashes)
SELECT CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE RPT_RECEIVED_TS > CRASH_TS + INTERVAL 720 HOURS) AS BIGINT) AS late_reports,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM rows GROUP BY 1
