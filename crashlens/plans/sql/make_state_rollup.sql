WITH rows AS (SELECT DISTINCT * FROM units)
SELECT VEH_MAKE_ID, VEH_LIC_STATE_ID, 2 AS level, CAST(count(*) AS BIGINT) AS vehicles FROM rows GROUP BY 1, 2
UNION ALL
SELECT VEH_MAKE_ID, NULL, 1, CAST(count(*) AS BIGINT) FROM rows GROUP BY 1
UNION ALL
SELECT NULL, NULL, 0, CAST(count(*) AS BIGINT) FROM rows
