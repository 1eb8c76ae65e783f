SELECT flat_id,
       coalesce(num_mrt_within_radius, 0) AS num_mrt_within_radius,
       coalesce(num_pri_sch_within_radius, 0) AS num_pri_sch_within_radius,
       coalesce(num_park_within_radius, 0) AS num_park_within_radius,
       coalesce(num_supermarkets_within_radius, 0) AS num_supermarkets_within_radius
FROM stored_sales LEFT JOIN spot_measures USING (latitude, longitude)
