SELECT p.DRVR_ZIP, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS crash_count
FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL'))
  AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_ZIP IS NOT NULL AND p.DRVR_ZIP <> 'NA'
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC
LIMIT 5
