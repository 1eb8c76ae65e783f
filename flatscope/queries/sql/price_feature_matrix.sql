WITH unscaled AS (
    SELECT e.*, w.* EXCLUDE (flat_id), f.town, f.floor_area_sqm, f.latitude, f.longitude, c.remaining_lease,
           (SELECT map(list(feature), list(mean)) FROM feature_scaler_fit) AS means,
           (SELECT map(list(feature), list(scale)) FROM feature_scaler_fit) AS scales
    FROM encoded_flats e
    JOIN warehouse_enrichment_run w USING (flat_id)
    JOIN stored_sales f USING (flat_id)
    JOIN cleaned_flats c USING (flat_id)
    WHERE real_resale_price IS NOT NULL
)
SELECT flat_id, town, real_resale_price,
       (floor_area_sqm - means['floor_area_sqm']) / scales['floor_area_sqm'] AS floor_area_sqm,
       (lease_epoch - means['lease_epoch']) / scales['lease_epoch'] AS lease_epoch,
       (num_mrt_within_radius - means['num_mrt_within_radius'])
           / scales['num_mrt_within_radius'] AS num_mrt_within_radius,
       (num_pri_sch_within_radius - means['num_pri_sch_within_radius'])
           / scales['num_pri_sch_within_radius'] AS num_pri_sch_within_radius,
       (num_park_within_radius - means['num_park_within_radius'])
           / scales['num_park_within_radius'] AS num_park_within_radius,
       (num_supermarkets_within_radius - means['num_supermarkets_within_radius'])
           / scales['num_supermarkets_within_radius'] AS num_supermarkets_within_radius,
       storey_code, flat_type_code, remaining_lease, latitude, longitude, distance_from_cbd,
       model_apartment, model_maisonette, model_model_a, model_multi_generation, model_new_generation, model_special
FROM unscaled
