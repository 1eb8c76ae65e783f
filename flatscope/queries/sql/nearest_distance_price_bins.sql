WITH sorted AS (
    SELECT kind, list(distance_km ORDER BY distance_km) AS distances, count(*) - 1 AS last_place
    FROM nearest_amenity_in_radius
    GROUP BY kind
),
neighbours AS (
    SELECT kind, (k * last_place) % 9 / 9 AS share,
           distances[(k * last_place) // 9 + 1] AS below, distances[(k * last_place + 8) // 9 + 1] AS above
    FROM (SELECT *, unnest(range(10)) AS k FROM sorted)
),
bins AS (
    SELECT kind, (row_number() OVER rising - 1)::INT AS bin, lag(edge) OVER rising AS bin_low, edge AS bin_high
    FROM (SELECT DISTINCT kind, below + (above - below) * share AS edge FROM neighbours)
    WINDOW rising AS (PARTITION BY kind ORDER BY edge)
    QUALIFY bin > 0
)
SELECT b.kind, bin, bin_low, bin_high, (bin_low + bin_high) / 2 AS distance_mid, count(flat_id) AS n,
       avg(price_per_sqm) AS mean_price_per_sqm
FROM bins b
LEFT JOIN nearest_amenity_in_radius f
    ON f.kind = b.kind AND distance_km <= bin_high AND (distance_km > bin_low OR bin = 1)
GROUP BY b.kind, bin, bin_low, bin_high
