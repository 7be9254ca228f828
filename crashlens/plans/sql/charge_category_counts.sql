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
  FROM rows)
SELECT category, CAST(count(*) AS BIGINT) AS charges,
       CAST(count(DISTINCT (CRASH_ID, UNIT_NBR, PRSN_NBR)) AS BIGINT) AS persons,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM cat GROUP BY 1
