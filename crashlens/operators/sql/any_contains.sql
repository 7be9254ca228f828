SELECT p_partkey, p_name, p_type FROM part
WHERE coalesce(contains(p_name, 'ring'), false) OR coalesce(contains(p_type, 'ring'), false)
