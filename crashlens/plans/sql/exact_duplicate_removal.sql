WITH t AS (
SELECT 'crashes' AS table_name, (SELECT count(*) FROM crashes) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM crashes)) AS distinct_rows
UNION ALL SELECT 'units', (SELECT count(*) FROM units), (SELECT count(*) FROM (SELECT DISTINCT * FROM units))
UNION ALL SELECT 'primary_person', (SELECT count(*) FROM primary_person), (SELECT count(*) FROM (SELECT DISTINCT * FROM primary_person))
UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM (SELECT DISTINCT * FROM charges))
UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM (SELECT DISTINCT * FROM damages))
UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements), (SELECT count(*) FROM (SELECT DISTINCT * FROM endorsements))
UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions), (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions))
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS removed_rows
FROM t
