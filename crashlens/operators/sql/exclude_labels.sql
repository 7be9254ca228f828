SELECT * FROM orders
WHERE o_orderpriority IS NOT NULL AND o_orderpriority NOT IN ('4-NOT SPECIFIED')
