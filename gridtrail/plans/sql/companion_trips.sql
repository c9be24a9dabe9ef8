-- Every two in-grid fixes of different trips in one minute, compared by great-circle distance.
WITH fixes AS (
  SELECT DISTINCT order_id AS trip_id, date_trunc('minute', ts) AS minute, lat, lon
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    AND trunc(lat * 1000) BETWEEN 34200 AND 34290 AND trunc(lon * 1000) BETWEEN 108910 AND 109000
), together AS (
  SELECT DISTINCT a.trip_id AS trip_a, b.trip_id AS trip_b, a.minute
  FROM fixes a JOIN fixes b ON a.minute = b.minute AND a.trip_id < b.trip_id
  WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 100
)
SELECT trip_a, trip_b, count(*) AS n_minutes, min(minute) AS first_minute, max(minute) AS last_minute
FROM together GROUP BY trip_a, trip_b HAVING count(*) >= 2
