WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT CAST(isodow(timezone('UTC', CRASH_TS)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', CRASH_TS)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS BIGINT) AS fatal_crashes
FROM cur WHERE CRASH_TS IS NOT NULL
GROUP BY 1, 2
