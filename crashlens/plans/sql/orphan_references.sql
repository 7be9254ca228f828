SELECT 'units->crashes' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crashes p WHERE p.CRASH_ID = c.CRASH_ID)) AS BIGINT) AS orphan_rows
FROM units c
UNION ALL
SELECT 'primary_person->units', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR))
FROM primary_person c
UNION ALL
SELECT 'charges->primary_person', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = c.CRASH_ID
                                          AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR))
FROM charges c
UNION ALL
SELECT 'damages->crashes', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crashes p WHERE p.CRASH_ID = c.CRASH_ID))
FROM damages c
UNION ALL
SELECT 'endorsements->units', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR))
FROM endorsements c
UNION ALL
SELECT 'restrictions->units', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR))
FROM restrictions c
