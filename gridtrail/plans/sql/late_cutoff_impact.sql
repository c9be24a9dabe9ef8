-- Trips that change if fixes later than a given wait are dropped.
WITH waits(wait_seconds) AS (
  VALUES (60::BIGINT), (600), (3600), (21600), (86400), (259200), (NULL)
), fixes AS (
  SELECT wait_seconds, order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings, waits
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    AND (wait_seconds IS NULL OR epoch_us(recv_ts) - epoch_us(ts) <= wait_seconds * 1000000)
), marked AS (
  SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px
  FROM fixes
  WINDOW w AS (PARTITION BY wait_seconds, trip_id ORDER BY ts, seq, lat, lon)
), trips AS (
  SELECT wait_seconds, trip_id, count(*) AS n_fixes,
         count(*) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)) AS length,
         arg_max({'lat': lat, 'lon': lon}, {'ts': ts, 'seq': seq, 'lat': lat, 'lon': lon}) AS label
  FROM marked GROUP BY wait_seconds, trip_id
), whole AS (
  SELECT w.wait_seconds, t.* EXCLUDE (wait_seconds)
  FROM trips t, waits w WHERE t.wait_seconds IS NULL AND w.wait_seconds IS NOT NULL
), compared AS (
  SELECT a.wait_seconds, a.n_fixes, coalesce(b.n_fixes, 0) AS n_kept,
         b.length <> a.length AS other_length, b.label <> a.label AS other_label
  FROM whole a LEFT JOIN trips b ON b.wait_seconds = a.wait_seconds AND b.trip_id = a.trip_id
)
SELECT w.wait_seconds,
       CAST(coalesce(sum(n_fixes - n_kept), 0) AS BIGINT) AS n_late_fixes,
       count(*) FILTER (WHERE n_kept = 0) AS n_lost_trips,
       count(*) FILTER (WHERE other_length) AS n_changed_lengths,
       count(*) FILTER (WHERE other_label) AS n_changed_labels
FROM waits w LEFT JOIN compared c ON c.wait_seconds = w.wait_seconds
WHERE w.wait_seconds IS NOT NULL
GROUP BY w.wait_seconds
