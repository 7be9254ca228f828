WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
ev AS (
  SELECT CRASH_ID, CNTY_NAME, CRASH_TS,
         CASE WHEN lag(CRASH_TS) OVER w IS NULL OR CRASH_TS - lag(CRASH_TS) OVER w > INTERVAL 30 MINUTES
              THEN 1 ELSE 0 END AS new_session
  FROM cur WHERE CRASH_TS IS NOT NULL AND CNTY_NAME IS NOT NULL
  WINDOW w AS (PARTITION BY CNTY_NAME ORDER BY CRASH_TS, CRASH_ID)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY CNTY_NAME ORDER BY CRASH_TS, CRASH_ID
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
  FROM ev),
sessions AS (
  SELECT CNTY_NAME, sn, min(CRASH_ID) AS session_id, min(CRASH_TS) AS session_start, count(*) AS session_size
  FROM numbered GROUP BY 1, 2)
SELECT n.CRASH_ID, s.session_id, s.session_start, CAST(s.session_size AS BIGINT) AS session_size
FROM numbered n JOIN sessions s ON n.CNTY_NAME = s.CNTY_NAME AND n.sn = s.sn
WHERE s.session_size >= 2
