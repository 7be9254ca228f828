SELECT v.* EXCLUDE (RPT_RECEIVED_TS), v.RPT_RECEIVED_TS AS valid_from, min(h.RPT_RECEIVED_TS) AS valid_to
FROM (SELECT DISTINCT * FROM crashes) v
LEFT JOIN crashes h ON h.CRASH_ID = v.CRASH_ID AND h.RPT_VERSION > v.RPT_VERSION
GROUP BY ALL
HAVING valid_to IS NULL OR valid_from < valid_to
