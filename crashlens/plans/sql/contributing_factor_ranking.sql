WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
cited AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, factor FROM (
    SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS factor FROM units
    UNION ALL SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM units)
  WHERE factor IS NOT NULL AND factor NOT IN ('NA', 'NONE', 'UNKNOWN')),
fatal AS (SELECT CRASH_ID FROM cur WHERE CRASH_SEV_ID = 'FATAL')
SELECT factor, CAST(count(*) AS BIGINT) AS vehicles, CAST(count(DISTINCT c.CRASH_ID) AS BIGINT) AS crashes,
       CAST(count(DISTINCT f.CRASH_ID) AS BIGINT) AS fatal_crashes,
       count(DISTINCT f.CRASH_ID) / count(DISTINCT c.CRASH_ID) AS fatal_share
FROM cited c LEFT JOIN fatal f ON c.CRASH_ID = f.CRASH_ID
GROUP BY factor
