WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
kw AS (SELECT * FROM (VALUES ('ALCOHOL'), ('SPEEDING'), ('FLED'), ('WET'), ('PARKED')) AS t(keyword))
SELECT kw.keyword,
       CAST((SELECT count(*) FROM cur WHERE contains(upper(cur.NARRATIVE), kw.keyword)) AS BIGINT) AS crashes
FROM kw
