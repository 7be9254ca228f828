SELECT CAST(n AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS crashes
FROM (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n FROM units GROUP BY 1) GROUP BY 1
