SELECT o.o_orderpriority, l.l_returnflag, CAST(count(*) AS BIGINT) AS pair_count
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
GROUP BY o.o_orderpriority, l.l_returnflag
