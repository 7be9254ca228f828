WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
cond AS (SELECT * FROM crash_conditions QUALIFY row_number() OVER (PARTITION BY CRASH_ID, RPT_VERSION) = 1)
SELECT upper(trim(LIGHT_COND_ID)) AS light, upper(trim(WTHR_COND_ID)) AS weather, CAST(count(*) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') AS BIGINT) AS fatal_crashes,
       CAST(count(*) FILTER (WHERE CRASH_SEV_ID = 'SUSPECTED SERIOUS INJURY') AS BIGINT) AS serious_crashes,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'FATAL') / count(*) AS fatal_rate,
       count(*) FILTER (WHERE CRASH_SEV_ID = 'SUSPECTED SERIOUS INJURY') / count(*) AS serious_rate
FROM cur LEFT JOIN cond ON cur.CRASH_ID = cond.CRASH_ID AND cur.RPT_VERSION = cond.RPT_VERSION
GROUP BY 1, 2
