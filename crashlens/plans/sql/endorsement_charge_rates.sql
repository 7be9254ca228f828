WITH drivers AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
                 WHERE DRVR_LIC_TYPE_ID = 'COMMERCIAL DRIVER LIC.'),
labels AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM endorsements),
rows AS (
  SELECT l.DRVR_LIC_ENDORS_ID,
         EXISTS (SELECT 1 FROM charges c WHERE c.CRASH_ID = d.CRASH_ID AND c.UNIT_NBR = d.UNIT_NBR
                 AND c.PRSN_NBR = d.PRSN_NBR) AS charged
  FROM drivers d JOIN labels l ON d.CRASH_ID = l.CRASH_ID AND d.UNIT_NBR = l.UNIT_NBR)
SELECT DRVR_LIC_ENDORS_ID, CAST(count(*) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE charged) AS BIGINT) AS charged_drivers
FROM rows GROUP BY 1
