-- The accepted lines of the uploaded CSV files as typed rows.
WITH split AS (
    SELECT file_id, dataset, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS parts
    FROM csv_files
), lines AS (
    SELECT file_id, dataset, line_no::INT AS line_no,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN (',' || line) SIMILAR TO '(,("(?:[^"]|"")*"|[^",\r\n]*))+' THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1)
           ] END AS fields
    FROM (SELECT file_id, dataset, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)
    WHERE line != ''
), headers AS (
    SELECT file_id, fields AS header FROM lines WHERE is_header
), names AS (
    SELECT file_id, position::INT AS position, raw_name,
           regexp_replace(regexp_replace(regexp_replace(raw_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
                                         '[\s\v\x85\pZ]+', '_', 'g'), '[^0-9A-Za-z_]', '', 'g') AS name
    FROM (SELECT file_id, unnest(header) AS raw_name, generate_subscripts(header, 1) AS position FROM headers)
), cells AS (
    SELECT file_id, line_no, dataset, name,
           regexp_replace(fields[position], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS value,
           replace(if(value SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?', value, NULL), ',', '.')::DOUBLE AS number,
           if(value IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, value) AS text
    FROM lines
    JOIN headers USING (file_id)
    JOIN (SELECT file_id, lower(name) AS name, min(position) AS position FROM names GROUP BY ALL) USING (file_id)
    WHERE NOT is_header AND len(fields) <= len(header)
)
SELECT file_id, line_no, dataset,
       any_value(number) FILTER (name = 'edad') AS edad,
       any_value(number) FILTER (name = 'hba1c') AS hba1c,
       any_value(number) FILTER (name = 'imc') AS imc,
       any_value(number) FILTER (name = 'colesterol_total') AS colesterol_total,
       any_value(text) FILTER (name = 'tipo_diabetes') AS tipo_diabetes,
       any_value(text) FILTER (name = 'riesgo_cardiovascular') AS riesgo_cardiovascular
FROM cells
GROUP BY ALL
