WITH bikes AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
               WHERE contains(upper(VEH_BODY_STYL_ID), 'MOTORCYCLE') OR VEH_BODY_STYL_ID = 'MOPED'),
riders AS (SELECT p.* FROM (SELECT DISTINCT * FROM primary_person) p
           JOIN bikes b ON p.CRASH_ID = b.CRASH_ID AND p.UNIT_NBR = b.UNIT_NBR)
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / count(*) AS killed_rate
FROM riders GROUP BY 1
