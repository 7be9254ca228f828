WITH latest AS (SELECT CRASH_ID, max(RPT_VERSION) AS v FROM crashes GROUP BY 1),
loaded_units AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE CRASH_ID IN (SELECT CRASH_ID FROM crashes)),
loaded_people AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM primary_person JOIN loaded_units USING (CRASH_ID, UNIT_NBR)),
fates AS (
    SELECT 'crashes' AS t, CASE WHEN RPT_VERSION < v THEN 's' ELSE 'l' END AS f
    FROM (SELECT DISTINCT * FROM crashes) JOIN latest USING (CRASH_ID)
    UNION ALL SELECT 'crash_conditions', CASE WHEN RPT_VERSION < v THEN 's' WHEN RPT_VERSION = v THEN 'l' ELSE 'o' END
    FROM (SELECT DISTINCT * FROM crash_conditions) LEFT JOIN latest USING (CRASH_ID)
    UNION ALL SELECT 'damages', CASE WHEN CRASH_ID IN (SELECT CRASH_ID FROM crashes) THEN 'l' ELSE 'o' END FROM (SELECT DISTINCT * FROM damages)
    UNION ALL SELECT 'units', CASE WHEN CRASH_ID IN (SELECT CRASH_ID FROM crashes) THEN 'l' ELSE 'o' END FROM (SELECT DISTINCT * FROM units)
    UNION ALL SELECT 'primary_person', CASE WHEN u.CRASH_ID IS NULL THEN 'o' ELSE 'l' END
    FROM (SELECT DISTINCT * FROM primary_person) LEFT JOIN loaded_units u USING (CRASH_ID, UNIT_NBR)
    UNION ALL SELECT 'endorsements', CASE WHEN u.CRASH_ID IS NULL THEN 'o' ELSE 'l' END
    FROM (SELECT DISTINCT * FROM endorsements) LEFT JOIN loaded_units u USING (CRASH_ID, UNIT_NBR)
    UNION ALL SELECT 'restrictions', CASE WHEN u.CRASH_ID IS NULL THEN 'o' ELSE 'l' END
    FROM (SELECT DISTINCT * FROM restrictions) LEFT JOIN loaded_units u USING (CRASH_ID, UNIT_NBR)
    UNION ALL SELECT 'charges', CASE WHEN p.CRASH_ID IS NULL THEN 'o' ELSE 'l' END
    FROM (SELECT DISTINCT * FROM charges) LEFT JOIN loaded_people p USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
    UNION ALL SELECT 'driver_licences', CASE WHEN p.CRASH_ID IS NULL THEN 'o' ELSE 'l' END
    FROM (SELECT DISTINCT * FROM driver_licences) LEFT JOIN loaded_people p USING (CRASH_ID, UNIT_NBR, PRSN_NBR)),
inputs AS (
    SELECT 'crashes' AS t, count(*) AS n FROM crashes UNION ALL SELECT 'crash_conditions', count(*) FROM crash_conditions
    UNION ALL SELECT 'damages', count(*) FROM damages UNION ALL SELECT 'units', count(*) FROM units
    UNION ALL SELECT 'primary_person', count(*) FROM primary_person UNION ALL SELECT 'endorsements', count(*) FROM endorsements
    UNION ALL SELECT 'restrictions', count(*) FROM restrictions UNION ALL SELECT 'charges', count(*) FROM charges
    UNION ALL SELECT 'driver_licences', count(*) FROM driver_licences)
SELECT t AS table_name, any_value(n) AS input_rows, any_value(n) - count(*) AS repeated_rows, count(*) FILTER (f = 's') AS superseded_rows,
       count(*) FILTER (f = 'o') AS orphan_rows, count(*) FILTER (f = 'l') AS loaded_rows
FROM fates JOIN inputs USING (t) GROUP BY t
