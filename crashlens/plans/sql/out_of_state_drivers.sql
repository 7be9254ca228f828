WITH plates AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(VEH_LIC_STATE_ID, ' ')) AS plate_state FROM units
  WHERE upper(trim(VEH_LIC_STATE_ID, ' ')) NOT IN ('NA', 'UN', '')),
drivers AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, upper(trim(DRVR_LIC_STATE_ID, ' ')) AS licence_state FROM primary_person
  WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND upper(trim(DRVR_LIC_STATE_ID, ' ')) NOT IN ('NA', 'UN', '')),
per_unit AS (
  SELECT p.CRASH_ID, p.UNIT_NBR, p.plate_state, max(CASE WHEN d.licence_state <> p.plate_state THEN 1 ELSE 0 END) AS other
  FROM plates p JOIN drivers d ON p.CRASH_ID = d.CRASH_ID AND p.UNIT_NBR = d.UNIT_NBR
  GROUP BY 1, 2, 3)
SELECT plate_state, CAST(count(*) AS BIGINT) AS vehicles, CAST(sum(other) AS BIGINT) AS out_of_state,
       sum(other) / count(*) AS out_of_state_share
FROM per_unit GROUP BY plate_state
