WITH storeys AS (
    SELECT storey_range, row_number() OVER (ORDER BY storey_range) - 1 AS code
    FROM (SELECT DISTINCT storey_range FROM flats WHERE storey_range IS NOT NULL)
)
SELECT flat_id, coalesce(code, -1)::INT AS storey_code,
       list_position(['2 ROOM', '3 ROOM', '4 ROOM', '5 ROOM', 'EXECUTIVE'], flat_type) - 1 AS flat_type_code,
       epoch(c.lease_commence_date)::BIGINT AS lease_epoch,
       if(c.flat_model = 'Apartment', 1, 0) AS model_apartment,
       if(c.flat_model = 'Maisonette', 1, 0) AS model_maisonette,
       if(c.flat_model = 'Model A', 1, 0) AS model_model_a,
       if(c.flat_model = 'Multi Generation', 1, 0) AS model_multi_generation,
       if(c.flat_model = 'New Generation', 1, 0) AS model_new_generation,
       if(c.flat_model IN ('Special', 'Type S1S2'), 1, 0) AS model_special
FROM flats JOIN cleaned_flats c USING (flat_id) LEFT JOIN storeys USING (storey_range)
WHERE flat_type IS NULL OR flat_type NOT IN ('1 ROOM', 'MULTI GENERATION', 'MULTI-GENERATION')
