WITH killed AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person
  WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
)
SELECT CAST(count(*) AS BIGINT) AS crash_count
FROM (SELECT CRASH_ID FROM killed GROUP BY CRASH_ID HAVING count(*) > 2)
