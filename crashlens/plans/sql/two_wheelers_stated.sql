SELECT CAST(count(*) AS BIGINT) AS vehicle_count
FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')) u
WHERE EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
