-- Thirty equal-width bins of the per-length trip counts.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), marked AS (
  SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY trip_id) AS n
  FROM fixes
  WINDOW w AS (PARTITION BY trip_id ORDER BY ts, seq, lat, lon)
), lengths AS (
  SELECT trip_id,
         CAST(count(*) FILTER (WHERE py IS NOT NULL AND (py <> y OR px <> x)) AS INTEGER) AS length
  FROM marked GROUP BY trip_id
), spine AS (
  SELECT CAST(range AS INTEGER) AS length
  FROM range(0, (SELECT coalesce(max(length), 0) + 1 FROM lengths))
), vals AS (
  SELECT count(l.trip_id) AS v FROM spine s LEFT JOIN lengths l ON l.length = s.length GROUP BY s.length
),
stats AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
bins AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi FROM stats, range(1, 31) WHERE lo IS NOT NULL),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor(30 * (v - lo) / (hi - lo)) AS INTEGER) + 1, 30) END AS bin
  FROM vals, stats
)
SELECT b.bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / 30.0 AS bin_lo, b.lo + b.bin * (b.hi - b.lo) / 30.0 AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS n_values
FROM bins b
