WITH rows AS (SELECT CRASH_ID, upper(trim(DAMAGED_PROPERTY)) AS text FROM (SELECT DISTINCT * FROM damages)),
sized AS (
  SELECT CRASH_ID, trim(regexp_split_to_array(text, '[0-9,]| AT ')[1]) AS item, string_split_regex(text, ' +') AS words,
         CASE WHEN words[-1] = 'FT' AND regexp_full_match(words[-2], '[0-9]{1,9}') THEN CAST(words[-2] AS BIGINT) END AS feet
  FROM rows WHERE text NOT IN ('', 'NONE'))
SELECT item, CAST(count(*) AS BIGINT) AS damages, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes,
       CAST(count(*) FILTER (WHERE feet IS NULL) AS BIGINT) AS unsized, CAST(count(*) FILTER (WHERE feet < 50) AS BIGINT) AS under_50_ft,
       CAST(count(*) FILTER (WHERE feet BETWEEN 50 AND 99) AS BIGINT) AS from_50_to_99_ft,
       CAST(count(*) FILTER (WHERE feet >= 100) AS BIGINT) AS from_100_ft
FROM sized GROUP BY 1
