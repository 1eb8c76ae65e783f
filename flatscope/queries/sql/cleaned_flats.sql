WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(lease_commence_date, '[1-9][0-9]{3}') THEN lease_commence_date::INT END AS began,
           [token::DOUBLE FOR token IN regexp_split_to_array(remaining_lease, '[\s\pZ\x0B\x85]+')
            IF regexp_full_match(token, '[0-9]+')] AS numbers
    FROM stored_sales
)
SELECT flat_id, price_per_sqm, standard_model AS flat_model, make_date(began, 1, 1) AS lease_commence_date,
       CASE WHEN len(numbers) > 1 THEN numbers[1] + numbers[2] / 12
            WHEN len(numbers) = 1 THEN numbers[1]
            ELSE 99 - ((year(transaction_month) - began) * 12 + month(transaction_month) - 1) / 12
       END AS remaining_lease
FROM parsed LEFT JOIN flat_model_catalog USING (flat_model)
