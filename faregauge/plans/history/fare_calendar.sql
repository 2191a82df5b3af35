-- uses: route_baselines
SELECT route_origin, route_dest, departure_date, days_to_departure, median_fare_usd,
       (1 + 0.02 * (30 - days_to_departure))::DECIMAL(4, 2) AS booking_factor,
       if(dayname(departure_date) IN ('Friday', 'Saturday'), 1.15, 1)::DECIMAL(4, 2)
           AS weekend_factor,
       round(median_fare_usd::DECIMAL(28, 2) * booking_factor * weekend_factor, 2)::DECIMAL(20, 2)
           AS expected_fare_usd
FROM route_baselines
JOIN (
    SELECT days AS days_to_departure, DATE '2025-12-15' + days::INTEGER AS departure_date
    FROM generate_series(1, 28, 3) AS offsets (days)
) ON quarter(departure_date) = quarter_bucket
