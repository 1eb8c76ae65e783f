-- Pairs within 2 km of a flat that has a unit price and an amenity, with the amenity's details.
SELECT p.flat_id, p.distance_km, f.price_per_sqm, a.*
FROM amenity_radius_pairs p JOIN stored_sales f USING (flat_id) JOIN amenities a USING (amenity_id)
WHERE f.price_per_sqm IS NOT NULL
