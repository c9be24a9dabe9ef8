-- Seconds from each clean fix to its trip's next fix, credited to the earlier fix's cell.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), p AS (
  SELECT ts, lead(ts) OVER w AS nts,
         CAST(trunc(lat * 1000) AS INTEGER) AS y, CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM fixes WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
)
SELECT y, x, sum((epoch_us(nts) - epoch_us(ts)) / 1e6) AS dwell_seconds, count(*) AS n_intervals
FROM p WHERE nts IS NOT NULL AND y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000
GROUP BY y, x
