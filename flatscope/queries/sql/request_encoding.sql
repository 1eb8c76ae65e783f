SELECT request_id,
       list_position(['2 ROOM', '3 ROOM', '4 ROOM', '5 ROOM', 'EXECUTIVE'], flat_type) - 1 AS flat_type_code,
       list_position([printf('%02d TO %02d', k, k + 2) FOR k IN range(1, 50, 3)], storey_range) - 1 AS storey_code,
       floor_area_sqm, lease_commence_date,
       if(region = 'East', 1, 0) AS region_east,
       if(region = 'North', 1, 0) AS region_north,
       if(region = 'North East', 1, 0) AS region_north_east,
       if(region = 'West', 1, 0) AS region_west,
       if(flat_model IN ('Apartment', 'Premium Apartment'), 1, 0) AS model_apartment,
       if(flat_model IN ('Executive Maisonette', 'Maisonette'), 1, 0) AS model_maisonette,
       if(flat_model IN ('Model A', 'Model A2', 'Simplified'), 1, 0) AS model_model_a,
       if(flat_model = 'New Generation', 1, 0) AS model_new_generation,
       if(flat_model IN ('Adjoined flat', 'DBSS', 'Special', 'Terrace', 'Type S1S2'), 1, 0) AS model_special
FROM valuation_requests LEFT JOIN town_regions USING (town)
