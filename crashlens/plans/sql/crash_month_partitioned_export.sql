WITH cur AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
SELECT strftime(timezone('UTC', CRASH_TS), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS crashes FROM cur GROUP BY 1
