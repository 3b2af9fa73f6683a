-- The narrowest type of every column of the uploaded CSV files.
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
), accepted AS (
    FROM lines JOIN headers USING (file_id) WHERE NOT is_header AND len(fields) <= len(header)
), cells AS (
    SELECT file_id, position, line_no,
           regexp_replace(fields[position], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare,
           if(bare IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, bare) AS value
    FROM (SELECT file_id, generate_subscripts(header, 1)::INT AS position FROM headers)
    LEFT JOIN accepted USING (file_id)
)
SELECT file_id, position,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]{1,18}') THEN 'bigint'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?') THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values,
       count(line_no) - count(value) AS n_null,
       count(*) FILTER (value NOT SIMILAR TO '[+-]?[0-9]+([.,][0-9]+)?') AS n_not_numeric
FROM cells
GROUP BY ALL
