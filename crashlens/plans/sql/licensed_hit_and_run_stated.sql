SELECT CAST(count(*) AS BIGINT) AS vehicle_count
FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_HNR_FL = 'Y' AND p.PRSN_TYPE_ID = 'DRIVER'
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
)
