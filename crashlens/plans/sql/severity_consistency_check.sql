WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
flags AS (
  SELECT coalesce(CRASH_SEV_ID = 'FATAL', false) AS reported_fatal,
         EXISTS (SELECT 1 FROM primary_person p WHERE p.CRASH_ID = cur.CRASH_ID AND p.PRSN_INJRY_SEV_ID = 'KILLED') AS has_killed
  FROM cur)
SELECT reported_fatal, has_killed, CAST(count(*) AS BIGINT) AS crashes FROM flags GROUP BY 1, 2
