WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
peds AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, bool_or(coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS killed
  FROM primary_person WHERE PRSN_TYPE_ID = 'PEDESTRIAN' GROUP BY 1, 2, 3)
SELECT c.CNTY_NAME, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crashes, CAST(count(*) AS BIGINT) AS pedestrians,
       CAST(count(*) FILTER (WHERE killed) AS BIGINT) AS pedestrians_killed
FROM peds p JOIN cur c ON p.CRASH_ID = c.CRASH_ID
GROUP BY c.CNTY_NAME
