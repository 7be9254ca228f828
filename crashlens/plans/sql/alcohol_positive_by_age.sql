WITH tested AS (
  SELECT * FROM (SELECT DISTINCT * FROM primary_person)
  WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
    AND PRSN_ALC_RSLT_ID IN ('POSITIVE', 'NEGATIVE'))
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS tested,
       CAST(count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'POSITIVE') AS BIGINT) AS positive,
       count(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'POSITIVE') / count(*) AS positive_rate,
       avg(PRSN_BAC_TEST_RSLT) FILTER (WHERE PRSN_ALC_RSLT_ID = 'POSITIVE') AS mean_bac
FROM tested GROUP BY 1
