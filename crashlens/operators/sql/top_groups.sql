SELECT l_suppkey, CAST(count(*) AS BIGINT) AS row_count
FROM lineitem GROUP BY l_suppkey
ORDER BY row_count DESC, l_suppkey ASC NULLS LAST
LIMIT 5
