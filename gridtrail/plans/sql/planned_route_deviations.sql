-- Unbroken runs of in-grid fixes two or more cells away from the plan that held at the time.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y, CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ts, seq, lat, lon) AS n
  FROM fixes WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000
), plans AS (
  SELECT order_id, plan_ts, lat AS lats, lon AS lons FROM route_plans
  WHERE order_id IS NOT NULL AND plan_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, plan_ts ORDER BY route_id DESC NULLS LAST) = 1
), planned AS (
  SELECT f.*, p.lats, p.lons FROM numbered f ASOF LEFT JOIN plans p ON f.trip_id = p.order_id AND f.ts >= p.plan_ts
), measured AS (
  SELECT trip_id, n, ts, list_min([
           greatest(abs(round(lats[i] * 1000) - y), abs(round(lons[i] * 1000) - x))
           FOR i IN range(1, least(len(lats), len(lons)) + 1)
           IF lats[i] BETWEEN -180 AND 180 AND lons[i] BETWEEN -180 AND 180
         ]) AS away
  FROM planned
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY trip_id ORDER BY n) AS run FROM measured WHERE away >= 2
)
SELECT trip_id, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY run) AS INTEGER) AS deviation,
       min(ts) AS from_ts, max(ts) AS to_ts, count(*) AS n_fixes, CAST(max(away) AS INTEGER) AS max_cells
FROM runs GROUP BY trip_id, run
