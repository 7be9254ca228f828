SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count
FROM primary_person
WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE')
  AND DRVR_LIC_STATE_ID IS NOT NULL AND DRVR_LIC_STATE_ID <> 'NA'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crash_count DESC, DRVR_LIC_STATE_ID ASC
LIMIT 1
