WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT CNTY_NAME, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS BIGINT) AS fatal_crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'SUSPECTED SERIOUS INJURY') AS BIGINT) AS serious_crashes
FROM cur WHERE CRASH_TS IS NOT NULL
GROUP BY 1, 2
