WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1),
per_unit AS (
  SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce(VEH_HNR_FL = 'Y', false)) AS hnr FROM units GROUP BY 1, 2)
SELECT c.CNTY_NAME, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE hnr) AS BIGINT) AS hit_and_run_units,
       count(*) FILTER (WHERE hnr) / count(*) AS hit_and_run_rate
FROM per_unit u JOIN cur c ON u.CRASH_ID = c.CRASH_ID
GROUP BY c.CNTY_NAME
