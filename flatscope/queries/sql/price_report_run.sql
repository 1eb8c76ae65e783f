WITH totals (report, row_count, n_total) AS (
    SELECT 'monthly_price_trend', count(*), sum(n) FROM monthly_price_trend
    UNION ALL SELECT 'floor_area_histogram', count(*), sum(n) FROM floor_area_histogram
    UNION ALL SELECT 'cbd_distance_histogram', count(*), sum(n) FROM cbd_distance_histogram
    UNION ALL SELECT 'top_town_price_boxes', count(*), sum(n) FROM top_town_price_boxes
    UNION ALL SELECT 'town_flat_type_prices', count(*), sum(n) FROM town_flat_type_prices
    UNION ALL SELECT 'price_by_lease_start', count(*), sum(n) FROM price_by_lease_start
    UNION ALL SELECT 'price_by_remaining_lease', count(*), sum(n) FROM price_by_remaining_lease
    UNION ALL SELECT 'cbd_price_line', count(*), sum(n) FROM cbd_price_line
    UNION ALL SELECT 'price_by_amenity_count', count(*), sum(n) FROM price_by_amenity_count
    UNION ALL SELECT 'nearest_distance_price_bins', count(*), sum(n) FROM nearest_distance_price_bins
    UNION ALL SELECT 'nearest_distance_price_line', count(*), sum(n) FROM nearest_distance_price_line
    UNION ALL SELECT 'station_price_extremes', count(*), sum(n) FROM station_price_extremes
    UNION ALL SELECT 'park_price_extremes', count(*), sum(n) FROM park_price_extremes
    UNION ALL SELECT 'school_distance_price_line', count(*), sum(n) FROM school_distance_price_line
    UNION ALL SELECT 'price_by_school_category', count(*), sum(n) FROM price_by_school_category
    UNION ALL SELECT 'price_by_school_programme', count(*), sum(n) FROM price_by_school_programme
)
SELECT report, row_count, coalesce(n_total, 0)::BIGINT AS n_total FROM totals
