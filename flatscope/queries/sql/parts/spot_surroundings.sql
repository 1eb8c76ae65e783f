-- The twelve amenity features of every known spot.
SELECT latitude, longitude,
       max(distance_km) FILTER (kind = 'school') AS school_dist,
       max(n_within_2km) FILTER (kind = 'school') AS num_school_2km,
       max(distance_km) FILTER (kind = 'hawker') AS hawker_dist,
       max(n_within_2km) FILTER (kind = 'hawker') AS num_hawker_2km,
       max(distance_km) FILTER (kind = 'park') AS park_dist,
       max(n_within_2km) FILTER (kind = 'park') AS num_park_2km,
       max(distance_km) FILTER (kind = 'mall') AS mall_dist,
       max(n_within_2km) FILTER (kind = 'mall') AS num_mall_2km,
       max(distance_km) FILTER (kind = 'mrt') AS mrt_dist,
       max(n_within_2km) FILTER (kind = 'mrt') AS num_mrt_2km,
       max(distance_km) FILTER (kind = 'supermarket') AS supermarket_dist,
       max(n_within_2km) FILTER (kind = 'supermarket') AS num_supermarket_2km
FROM spot_nearest
GROUP BY latitude, longitude
