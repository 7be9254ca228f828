WITH rows AS (SELECT DISTINCT * FROM charges),
cat AS (
  SELECT *, CASE
    WHEN CHARGE IS NULL THEN 'MISSING'
    WHEN contains(upper(CHARGE), 'SPEED') THEN 'SPEED'
    WHEN contains(upper(CHARGE), 'INTOXICATED') OR contains(upper(CHARGE), 'ALCOHOL')
         OR contains(upper(CHARGE), 'OPEN CONTAINER') THEN 'IMPAIRED'
    WHEN contains(upper(CHARGE), 'LICENSE') THEN 'LICENSE'
    WHEN contains(upper(CHARGE), 'FINANCIAL RESPONSIBILITY') OR contains(upper(CHARGE), 'INSURANCE') THEN 'INSURANCE'
    ELSE 'OTHER' END AS category
  FROM rows),
drivers AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, upper(trim(DRVR_LIC_NBR)) AS nbr FROM driver_licences
  WHERE regexp_full_match(upper(trim(DRVR_LIC_NBR)), '[A-Z][0-9]{11}') AND upper(trim(DRVR_LIC_NBR)) NOT LIKE '%00000000000')
SELECT nbr AS DRVR_LIC_NBR, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crash_count, CAST(count(*) AS BIGINT) AS charge_count,
       string_agg(DISTINCT category, ',' ORDER BY category) AS categories
FROM cat JOIN drivers USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
GROUP BY 1 HAVING count(DISTINCT CRASH_ID) >= 2
