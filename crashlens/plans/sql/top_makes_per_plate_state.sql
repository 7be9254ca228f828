WITH counts AS (
  SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS vehicles
  FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID, VEH_MAKE_ID FROM units)
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA' AND VEH_MAKE_ID <> 'NA'
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY vehicles DESC, VEH_MAKE_ID) AS rn FROM counts)
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, CAST(vehicles AS BIGINT) AS vehicles, CAST(rn AS INTEGER) AS "rank"
FROM ranked WHERE rn <= 3
