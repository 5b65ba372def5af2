-- Reference definitions of the conformed tables in DuckDB SQL, over the raw
-- tables report_files, report_lines and airport_directory. Tests prefix a
-- final SELECT with this WITH-list and compare the result with the Spark job.
--   file_status  one row per delivered file, with current flag and status
--   M            the conformed movement table
--   D            the conformed airport directory
--   FIRST        first directory row per non-null code
--   R            movements dated on or after 2019-01-01
WITH
layout AS (
  SELECT file_id, source, dataset, file_name, delivered_at, header,
         row_number() OVER (PARTITION BY source, dataset ORDER BY delivered_at DESC, file_id DESC) = 1 AS current,
         list_transform(string_split(header, ';'), lambda x: replace(trim(x), ' ', '_')) AS names
  FROM report_files
),
layout_pos AS (
  SELECT *,
         len(names) AS n_header_fields,
         coalesce(nullif(coalesce(list_position(names, 'Fecha_UTC'), 0), 0),
                  nullif(coalesce(list_position(names, 'Fecha'), 0), 0)) AS p_date,
         nullif(coalesce(list_position(names, 'Hora_UTC'), 0), 0) AS p_time,
         nullif(coalesce(list_position(names, 'Tipo_de_Movimiento'), 0), 0) AS p_move,
         nullif(coalesce(list_position(names, 'Aeropuerto'), 0), 0) AS p_airport,
         nullif(coalesce(list_position(names, 'Origen/Destino'), 0), 0) AS p_other,
         coalesce(nullif(coalesce(list_position(names, 'Aerolinea_Nombre'), 0), 0),
                  nullif(coalesce(list_position(names, 'Aerolínea_Nombre'), 0), 0)) AS p_airline,
         nullif(coalesce(list_position(names, 'Aeronave'), 0), 0) AS p_aircraft,
         nullif(coalesce(list_position(names, 'Pasajeros'), 0), 0) AS p_passengers,
         nullif(coalesce(list_position(names, 'PAX'), 0), 0) AS p_pax,
         nullif(coalesce(list_position(names, 'Tipo_de_Vuelo'), 0), 0) AS p_tipo,
         nullif(coalesce(list_position(names, 'Estado_Dato'), 0), 0) AS p_estado
  FROM layout
),
split_lines AS (
  SELECT file_id, line_no, line,
         CASE WHEN strpos(line, '"') = 0 THEN string_split(line, ';')
              ELSE list_transform(
                     regexp_extract_all(';' || line, ';("[^"]*(?:""[^"]*)*"|[^;]*)', 1),
                     lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                               THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)
         END AS fields
  FROM report_lines
  WHERE line <> ''
),
line_stats AS (
  SELECT file_id, count(*) AS n_lines, max(len(fields)) AS max_fields,
         bool_or(strpos(line, chr(65533)) > 0) AS undecodable
  FROM split_lines GROUP BY file_id
),
status_reason AS (
  SELECT y.*, coalesce(s.n_lines, 0) AS n_lines,
         CASE WHEN y.header IS NULL THEN 'zero_bytes'
              WHEN coalesce(s.undecodable, false) THEN 'undecodable'
              WHEN coalesce(s.max_fields, 0) > y.n_header_fields THEN 'extra_field'
              WHEN y.p_date IS NULL THEN 'no_date_column' END AS reason
  FROM layout_pos y LEFT JOIN line_stats s USING (file_id)
),
file_status AS (
  SELECT *,
         CASE WHEN reason IS NOT NULL THEN 'error' WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
         CASE WHEN reason IS NULL AND n_lines > 0 THEN n_lines ELSE 0 END AS n_rows
  FROM status_reason
),
raw_fields AS (
  SELECT f.dataset, f.source, l.file_id, l.line_no,
         l.fields[f.p_date] AS t_date, l.fields[f.p_time] AS t_time, l.fields[f.p_move] AS t_move,
         l.fields[f.p_airport] AS t_airport, l.fields[f.p_other] AS t_other,
         l.fields[f.p_airline] AS t_airline, l.fields[f.p_aircraft] AS t_aircraft,
         l.fields[f.p_passengers] AS t_passengers, l.fields[f.p_pax] AS t_pax,
         l.fields[f.p_tipo] AS t_tipo, l.fields[f.p_estado] AS t_estado
  FROM split_lines l JOIN file_status f USING (file_id)
  WHERE f.current AND f.status = 'ok'
),
clean_fields AS (
  SELECT dataset, source, file_id, line_no,
    CASE WHEN t_date = '' OR t_date IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_date END AS v_date,
    CASE WHEN t_time = '' OR t_time IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_time END AS v_time,
    CASE WHEN t_move = '' OR t_move IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_move END AS v_move,
    CASE WHEN t_airport = '' OR t_airport IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_airport END AS v_airport,
    CASE WHEN t_other = '' OR t_other IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_other END AS v_other,
    CASE WHEN t_airline = '' OR t_airline IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_airline END AS v_airline,
    CASE WHEN t_aircraft = '' OR t_aircraft IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_aircraft END AS v_aircraft,
    CASE WHEN t_passengers = '' OR t_passengers IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_passengers END AS v_passengers,
    CASE WHEN t_pax = '' OR t_pax IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_pax END AS v_pax,
    CASE WHEN t_tipo = '' OR t_tipo IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_tipo END AS v_tipo,
    CASE WHEN t_estado = '' OR t_estado IN ('NA','NaN','nan','-NaN','-nan','N/A','n/a','NULL','null','None','<NA>','#N/A','#N/A N/A','#NA','1.#IND','-1.#IND','1.#QNAN','-1.#QNAN') THEN NULL ELSE t_estado END AS v_estado
  FROM raw_fields
),
date_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(v_date, '/', 1) AS INTEGER) END AS d_day,
    CASE WHEN regexp_full_match(v_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(v_date, '/', 2) AS INTEGER) END AS d_month,
    CASE WHEN regexp_full_match(v_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(v_date, '/', 3) AS INTEGER) END AS d_year
  FROM clean_fields
),
M AS (
  SELECT dataset, source, file_id, line_no,
    CASE WHEN d_month BETWEEN 1 AND 12 AND d_year >= 1 THEN
      CASE WHEN d_day BETWEEN 1 AND day(last_day(make_date(d_year, d_month, 1))) THEN make_date(d_year, d_month, d_day) END
    END AS flight_date,
    v_time AS flight_time, v_move AS movement_type, v_airport AS airport, v_other AS other_airport,
    v_airline AS airline, v_aircraft AS aircraft,
    CASE WHEN regexp_full_match(v_passengers, '[+-]?[0-9]+') THEN TRY_CAST(v_passengers AS BIGINT) END AS passengers,
    CASE WHEN regexp_full_match(v_pax, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(regexp_replace(v_pax, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pax,
    v_tipo AS Tipo_de_Vuelo, v_estado AS Estado_Dato,
    v_date AS raw_date, v_pax AS raw_pax, v_passengers AS raw_passengers
  FROM date_parts
),
D AS (
  SELECT CAST(row_no AS BIGINT) AS source_order,
         nullif(local, '') AS code, nullif(denominacion, '') AS name, nullif(iata, '') AS iata,
         nullif(oaci, '') AS icao, nullif(tipo, '') AS kind,
         CASE WHEN regexp_full_match(elev, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(elev AS DOUBLE) END AS elevation,
         nullif(uom_elev, '') AS elevation_unit, nullif(provincia, '') AS province, nullif(uso, '') AS usage,
         CASE WHEN regexp_full_match(longitud, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(longitud AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(latitud, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(latitud AS DOUBLE) END AS lon
  FROM airport_directory
),
FIRST AS (
  SELECT source_order, code, name, iata, icao, kind, elevation, elevation_unit, province, usage, lat, lon
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY source_order) AS rn FROM D WHERE code IS NOT NULL)
  WHERE rn = 1
),
R AS (
  SELECT * FROM M WHERE flight_date >= DATE '2019-01-01'
)
