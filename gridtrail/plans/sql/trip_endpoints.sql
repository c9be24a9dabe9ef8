-- First and last clean fix of each trip.
SELECT order_id AS trip_id,
       arg_min(lat, (ts, seq, lat, lon)) AS first_lat, arg_min(lon, (ts, seq, lat, lon)) AS first_lon,
       arg_max(lat, (ts, seq, lat, lon)) AS last_lat, arg_max(lon, (ts, seq, lat, lon)) AS last_lon
FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
GROUP BY order_id
