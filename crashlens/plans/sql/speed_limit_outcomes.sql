WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT CRASH_SPEED_LIMIT, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS BIGINT) AS fatal_crashes
FROM cur GROUP BY 1
