-- Sectors with stride 91 of in-grid fixes in trip order.
WITH fixes AS (
  SELECT order_id AS trip_id, ts, seq, lat, lon,
         CAST(trunc(lat * 1000) AS INTEGER) AS y,
         CAST(trunc(lon * 1000) AS INTEGER) AS x
  FROM pings
  WHERE order_id IS NOT NULL AND ts IS NOT NULL AND isfinite(lat) AND isfinite(lon)
)
SELECT trip_id,
       coalesce(list(CAST((y - 34200) * 91 + (x - 108910) AS INTEGER) ORDER BY ts, seq, lat, lon)
                FILTER (WHERE y BETWEEN 34200 AND 34290 AND x BETWEEN 108910 AND 109000), []::INTEGER[]) AS sectors
FROM fixes GROUP BY trip_id
