WITH seen AS (
    SELECT DISTINCT upper(trim(VIN, ' ')) AS vin, CRASH_ID FROM units),
vins AS (
    SELECT DISTINCT vin FROM seen WHERE regexp_full_match(vin, '[A-Z0-9]{11,17}') AND vin <> repeat(vin[1], length(vin))),
pairs AS (
    SELECT a.vin AS vin_a, b.vin AS vin_b, CASE WHEN starts_with(b.vin, a.vin) THEN 'cut' ELSE 'typo' END AS kind
    FROM vins a JOIN vins b ON a.vin < b.vin AND CASE
        WHEN starts_with(b.vin, a.vin) THEN true
        -- One error leaves the first or the last five characters as they are.
        WHEN left(a.vin, 5) = left(b.vin, 5) OR right(a.vin, 5) = right(b.vin, 5) THEN damerau_levenshtein(a.vin, b.vin) = 1
        ELSE false END),
partners AS (
    SELECT vin, count(*) AS n FROM (SELECT vin_a AS vin FROM pairs UNION ALL SELECT vin_b FROM pairs) GROUP BY vin)
SELECT vin_a, vin_b, any_value(kind) AS kind, count(DISTINCT CRASH_ID) AS crash_count, bool_or(n > 1) AS ambiguous
FROM (SELECT *, unnest([vin_a, vin_b]) AS vin FROM pairs) JOIN partners USING (vin) JOIN seen USING (vin)
GROUP BY vin_a, vin_b
