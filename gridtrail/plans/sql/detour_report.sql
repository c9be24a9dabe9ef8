-- Distance driven inside the grid by each trip, and the median between the same two zones.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    AND trunc(lat * 1000) BETWEEN 34200 AND 34290 AND trunc(lon * 1000) BETWEEN 108910 AND 109000
), p AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM fixes WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
), driven AS (
  SELECT trip_id,
         CAST(trunc(arg_min(lat, (ts, seq, lat, lon)) * 100) AS INTEGER) AS from_y,
         CAST(trunc(arg_min(lon, (ts, seq, lat, lon)) * 100) AS INTEGER) AS from_x,
         CAST(trunc(arg_max(lat, (ts, seq, lat, lon)) * 100) AS INTEGER) AS to_y,
         CAST(trunc(arg_max(lon, (ts, seq, lat, lon)) * 100) AS INTEGER) AS to_x,
         sum(2 * 6371.0 * asin(sqrt(least(
           pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2), 1.0)))
         ) FILTER (WHERE plat IS NOT NULL) AS driven_km
  FROM p GROUP BY trip_id HAVING min(ts) < max(ts)
), typical AS (
  SELECT *, CASE WHEN count(*) OVER z >= 5 THEN median(driven_km) OVER z END AS typical_km
  FROM driven WINDOW z AS (PARTITION BY from_y, from_x, to_y, to_x)
)
SELECT trip_id, from_y, from_x, to_y, to_x, driven_km, typical_km,
       CASE WHEN typical_km > 0 THEN driven_km / typical_km END AS ratio
FROM typical
