WITH styles AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
rows AS (SELECT s.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID AS sev
         FROM (SELECT DISTINCT * FROM primary_person) p
         JOIN styles s ON p.CRASH_ID = s.CRASH_ID AND p.UNIT_NBR = s.UNIT_NBR)
SELECT VEH_BODY_STYL_ID,
       CAST(count(*) FILTER (WHERE sev = 'NOT INJURED') AS BIGINT) AS not_injured,
       CAST(count(*) FILTER (WHERE sev = 'POSSIBLE INJURY') AS BIGINT) AS possible,
       CAST(count(*) FILTER (WHERE sev = 'NON-INCAPACITATING INJURY') AS BIGINT) AS non_incapacitating,
       CAST(count(*) FILTER (WHERE sev = 'INCAPACITATING INJURY') AS BIGINT) AS incapacitating,
       CAST(count(*) FILTER (WHERE sev = 'KILLED') AS BIGINT) AS killed,
       CAST(count(*) FILTER (WHERE sev IS NULL OR sev NOT IN ('NOT INJURED', 'POSSIBLE INJURY',
            'NON-INCAPACITATING INJURY', 'INCAPACITATING INJURY', 'KILLED')) AS BIGINT) AS other
FROM rows GROUP BY 1
