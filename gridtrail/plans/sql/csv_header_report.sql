-- Per upload: header columns, marks, line and valid counts.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM ping_lines
), h AS (
  SELECT file_name, regexp_replace(text, '^\x{FEFF}', '') AS header,
         starts_with(line, chr(65279)) AS has_bom, ends_with(line, chr(13)) AS crlf
  FROM l WHERE line_no = 1
), hc AS (
  SELECT *, string_split(header, ',') AS cols,
         list_transform(string_split(header, ','),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN f[2:-2] ELSE f END) AS names
  FROM h
), d AS (
  SELECT l.file_name, l.line_no, l.line, l.text, hc.header, len(string_split(l.text, ',')) AS n_fields, len(hc.cols) AS n_columns,
         string_split(l.text, ',')[list_position(hc.names, 'OrderID')] AS f_id,
         string_split(l.text, ',')[list_position(hc.names, 'TimeStamp')] AS f_ts,
         string_split(l.text, ',')[list_position(hc.names, 'lat')] AS f_lat,
         string_split(l.text, ',')[list_position(hc.names, 'lon')] AS f_lon
  FROM l JOIN hc USING (file_name) WHERE l.line_no > 1
), u AS (
  SELECT * REPLACE (
    CASE WHEN length(f_id) >= 2 AND starts_with(f_id, '"') AND ends_with(f_id, '"') THEN f_id[2:-2] ELSE f_id END AS f_id,
    CASE WHEN length(f_ts) >= 2 AND starts_with(f_ts, '"') AND ends_with(f_ts, '"') THEN f_ts[2:-2] ELSE f_ts END AS f_ts,
    CASE WHEN length(f_lat) >= 2 AND starts_with(f_lat, '"') AND ends_with(f_lat, '"') THEN f_lat[2:-2] ELSE f_lat END AS f_lat,
    CASE WHEN length(f_lon) >= 2 AND starts_with(f_lon, '"') AND ends_with(f_lon, '"') THEN f_lon[2:-2] ELSE f_lon END AS f_lon)
  FROM d
), j AS (
  SELECT *,
    CASE WHEN text = '' THEN 'blank'
         WHEN text = header THEN 'repeated_header'
         WHEN n_fields <> n_columns THEN 'field_count'
         WHEN coalesce(f_id, '') = '' THEN 'missing_id'
         WHEN NOT coalesce(regexp_full_match(f_ts, '[0-9]+'), false) OR TRY_CAST(f_ts AS BIGINT) IS NULL THEN 'bad_timestamp'
         WHEN NOT coalesce(regexp_full_match(f_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
           OR NOT coalesce(regexp_full_match(f_lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_coordinate'
    END AS reason
  FROM u
), valid AS (
  SELECT file_name, line_no, f_id AS trip_id, CAST(f_ts AS BIGINT) AS ts_epoch,
         CAST(f_lat AS DOUBLE) AS lat, CAST(f_lon AS DOUBLE) AS lon
  FROM j WHERE reason IS NULL
)
SELECT hc.file_name, hc.cols AS columns, hc.has_bom, hc.crlf,
       (SELECT count(*) FROM ping_lines p WHERE p.file_name = hc.file_name) AS n_lines,
       (SELECT count(*) FROM valid v WHERE v.file_name = hc.file_name) AS n_valid
FROM hc
