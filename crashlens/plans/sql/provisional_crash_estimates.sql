WITH first AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_RECEIVED_TS, RPT_VERSION) = 1),
numbered AS (
  SELECT CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE) AS month,
         greatest(datediff('month', timezone('UTC', CRASH_TS), timezone('UTC', RPT_RECEIVED_TS)), 0) AS delay,
         datediff('month', timezone('UTC', CRASH_TS), TIMESTAMP '2025-01-01') AS left_months
  FROM first WHERE CRASH_TS IS NOT NULL),
months AS (SELECT month, left_months, count(*) AS final_crashes FROM numbered WHERE left_months > 0 GROUP BY ALL),
known AS (
  SELECT m.month, m.left_months, d.delay, count(n.month) AS crashes
  FROM months m CROSS JOIN (SELECT unnest(range(0, (SELECT max(left_months) + 1 FROM months))) AS delay) d
  LEFT JOIN numbered n ON n.month = m.month AND n.delay <= d.delay
  GROUP BY ALL),
factors AS (
  SELECT a.delay, CASE WHEN sum(a.crashes) = 0 THEN 1 ELSE sum(b.crashes) / sum(a.crashes) END AS factor
  FROM known a JOIN known b ON b.month = a.month AND b.delay = a.delay + 1
  WHERE a.left_months > a.delay + 1 GROUP BY a.delay)
SELECT m.month, k.crashes AS reported_crashes,
       k.crashes * coalesce((SELECT product(factor) FROM factors f WHERE f.delay >= m.left_months - 1), 1) AS estimated_crashes, m.final_crashes
FROM months m JOIN known k ON k.month = m.month AND k.delay = m.left_months - 1
