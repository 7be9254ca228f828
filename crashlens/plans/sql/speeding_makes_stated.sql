WITH states AS (
  SELECT u.VEH_LIC_STATE_ID
  FROM charges c JOIN units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 25
), colours AS (
  SELECT VEH_COLOR_ID FROM units
  WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), speeders AS (
  SELECT DISTINCT p.CRASH_ID, p.UNIT_NBR
  FROM primary_person p JOIN charges c
    ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') AND contains(c.CHARGE, 'SPEED')
), hits AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID
  FROM units u JOIN speeders s ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR
  WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS vehicle_count
FROM hits GROUP BY VEH_MAKE_ID
ORDER BY vehicle_count DESC, VEH_MAKE_ID ASC
LIMIT 5
