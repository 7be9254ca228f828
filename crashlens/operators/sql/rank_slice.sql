WITH sums AS (
  SELECT p_brand, CAST(sum(p_size) AS BIGINT) AS total_size FROM part GROUP BY p_brand
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_size DESC NULLS LAST, p_brand ASC NULLS LAST) AS INTEGER) AS "rank"
  FROM sums
)
SELECT p_brand, total_size, "rank" FROM ranked WHERE "rank" BETWEEN 3 AND 5
