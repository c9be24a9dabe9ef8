-- Neighbouring clean-fix pairs per implied speed band.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), p AS (
  SELECT lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, ts, lat, lon
  FROM fixes WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
), m AS (
  SELECT (epoch_us(ts) - epoch_us(pts)) / 1e6 AS s,
         2 * 6371000.0 * asin(sqrt(least(
           pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2), 1.0))) AS d
  FROM p WHERE pts IS NOT NULL
), b AS (
  SELECT CASE WHEN s = 0 THEN 'same_time' WHEN d / s < 1 THEN '0-1' WHEN d / s < 5 THEN '1-5'
              WHEN d / s < 15 THEN '5-15' WHEN d / s < 35 THEN '15-35' WHEN d / s < 70 THEN '35-70'
              ELSE '70+' END AS band FROM m
), names(band) AS (VALUES ('same_time'), ('0-1'), ('1-5'), ('5-15'), ('15-35'), ('35-70'), ('70+'))
SELECT n.band, count(b.band) AS n_pairs FROM names n LEFT JOIN b ON b.band = n.band GROUP BY n.band
