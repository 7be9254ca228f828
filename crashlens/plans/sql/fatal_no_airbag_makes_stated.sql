WITH cars AS (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
    AND regexp_matches(u.VEH_BODY_STYL_ID, '(^|[^A-Za-z])CAR([^A-Za-z]|$)')
    AND p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
)
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS vehicle_count
FROM cars GROUP BY VEH_MAKE_ID
ORDER BY vehicle_count DESC, VEH_MAKE_ID ASC
LIMIT 5
