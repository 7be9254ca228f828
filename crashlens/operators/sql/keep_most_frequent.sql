WITH top AS (
  SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL
  GROUP BY o_custkey ORDER BY count(*) DESC, o_custkey ASC LIMIT 10
)
SELECT * FROM orders WHERE o_custkey IN (SELECT o_custkey FROM top)
