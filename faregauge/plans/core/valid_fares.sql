-- The cast goes through text, so that cents are taken from a double's shortest decimal form.
-- NaN needs a test of its own: DuckDB skips the limit where Parquet statistics seem to settle it.
SELECT year, quarter,
       least(origin, dest) AS route_origin,
       greatest(origin, dest) AS route_dest,
       airline_id, carrier,
       TRY_CAST(mkt_fare_usd::VARCHAR AS DECIMAL(18, 2)) AS fare_usd,
       passengers, distance_miles, loaded_at
FROM fares_historical
WHERE isfinite(mkt_fare_usd) AND mkt_fare_usd > 0 AND mkt_fare_usd < 1e16
  AND passengers > 0 AND origin <> dest
