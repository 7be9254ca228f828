WITH latest AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT CRASH_ID, CRASH_TS, CNTY_NAME, CRASH_SEV_ID, NARRATIVE,
       ARRAY(SELECT row(UNIT_NBR, UNIT_DESC_ID, VEH_MAKE_ID, VEH_BODY_STYL_ID, VIN, VEH_HNR_FL) FROM (SELECT DISTINCT * FROM units) u WHERE u.CRASH_ID = latest.CRASH_ID
             ORDER BY UNIT_NBR NULLS FIRST, UNIT_DESC_ID NULLS FIRST, VEH_MAKE_ID NULLS FIRST, VEH_BODY_STYL_ID NULLS FIRST, VIN NULLS FIRST, VEH_HNR_FL NULLS FIRST) AS units,
       ARRAY(SELECT row(UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_AGE, PRSN_INJRY_SEV_ID) FROM (SELECT DISTINCT * FROM primary_person) p WHERE p.CRASH_ID = latest.CRASH_ID
             ORDER BY UNIT_NBR NULLS FIRST, PRSN_NBR NULLS FIRST, PRSN_TYPE_ID NULLS FIRST, PRSN_AGE NULLS FIRST, PRSN_INJRY_SEV_ID NULLS FIRST) AS persons,
       ARRAY(SELECT row(UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR) FROM (SELECT DISTINCT * FROM charges) c WHERE c.CRASH_ID = latest.CRASH_ID
             ORDER BY UNIT_NBR NULLS FIRST, PRSN_NBR NULLS FIRST, CHARGE NULLS FIRST, CITATION_NBR NULLS FIRST) AS charges,
       ARRAY(SELECT DAMAGED_PROPERTY FROM (SELECT DISTINCT * FROM damages) d WHERE d.CRASH_ID = latest.CRASH_ID ORDER BY DAMAGED_PROPERTY NULLS FIRST) AS damages
FROM latest
