WITH numbers AS (SELECT distance_from_cbd AS x FROM cbd_distance_update WHERE x IS NOT NULL),
bounds AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM numbers
    HAVING count(*) > 0
),
placed AS (SELECT x, least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin FROM numbers, bounds)
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high, count(x) AS n
FROM (SELECT lo, hi, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN placed USING (bin)
GROUP BY bin, lo, hi
