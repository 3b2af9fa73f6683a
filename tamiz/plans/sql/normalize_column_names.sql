-- The safe name of every header field of the uploaded CSV files.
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
)
SELECT *, name = '' OR count(*) OVER (PARTITION BY file_id, lower(name)) > 1 AS unusable
FROM names
