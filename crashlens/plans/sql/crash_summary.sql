WITH ids AS (SELECT CRASH_ID FROM units UNION SELECT CRASH_ID FROM primary_person),
u AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units_count,
             bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hit_and_run FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) AS persons_count, count(*) FILTER (WHERE k) AS killed,
             count(*) FILTER (WHERE i) AS injured
      FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
                   bool_or(coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)) AS k,
                   bool_or(coalesce(PRSN_INJRY_SEV_ID IN ('POSSIBLE INJURY', 'NON-INCAPACITATING INJURY',
                                                         'INCAPACITATING INJURY'), false)) AS i
            FROM primary_person GROUP BY 1, 2, 3) GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) AS charges_count FROM (SELECT DISTINCT * FROM charges) GROUP BY 1)
SELECT ids.CRASH_ID,
       CAST(coalesce(u.units_count, 0) AS BIGINT) AS units_count,
       CAST(coalesce(p.persons_count, 0) AS BIGINT) AS persons_count,
       CAST(coalesce(p.killed, 0) AS BIGINT) AS killed,
       CAST(coalesce(p.injured, 0) AS BIGINT) AS injured,
       CAST(coalesce(c.charges_count, 0) AS BIGINT) AS charges_count,
       coalesce(u.hit_and_run, false) AS hit_and_run
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID) LEFT JOIN c USING (CRASH_ID)
