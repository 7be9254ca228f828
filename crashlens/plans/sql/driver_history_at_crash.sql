WITH latest AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
drivers AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, upper(trim(DRVR_LIC_NBR)) AS DRVR_LIC_NBR FROM driver_licences
  WHERE regexp_full_match(upper(trim(DRVR_LIC_NBR)), '[A-Z][0-9]{11}') AND upper(trim(DRVR_LIC_NBR)) NOT LIKE '%00000000000'),
own AS (
  SELECT DRVR_LIC_NBR, CRASH_ID, CRASH_TS, count(c.CRASH_KEY) AS charged
  FROM drivers JOIN latest USING (CRASH_ID)
  LEFT JOIN (SELECT DISTINCT *, CRASH_ID AS CRASH_KEY FROM charges) c USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
  WHERE CRASH_TS IS NOT NULL GROUP BY ALL)
SELECT a.DRVR_LIC_NBR, a.CRASH_ID, a.CRASH_TS,
       count(b.CRASH_ID) FILTER (b.CRASH_TS >= a.CRASH_TS - INTERVAL 8760 HOURS) AS prior_crashes,
       CAST(coalesce(sum(b.charged) FILTER (b.CRASH_TS >= a.CRASH_TS - INTERVAL 8760 HOURS), 0) AS BIGINT) AS prior_charges,
       (epoch_us(a.CRASH_TS) - epoch_us(max(b.CRASH_TS))) // 86400000000 AS days_since_last
FROM own a LEFT JOIN own b ON b.DRVR_LIC_NBR = a.DRVR_LIC_NBR AND b.CRASH_TS < a.CRASH_TS
GROUP BY a.DRVR_LIC_NBR, a.CRASH_ID, a.CRASH_TS
