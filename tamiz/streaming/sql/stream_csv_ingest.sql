-- The ledger of the uploaded CSV files.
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
)
SELECT file_id, csv_files.dataset,
       CASE WHEN bool_or(is_header AND fields IS NULL) THEN 'bad_header'
            WHEN bool_or(NOT is_header) THEN 'loaded' ELSE 'empty' END AS status,
       count(*) FILTER (NOT is_header AND len(fields) <= len(header)) AS n_accepted,
       count(*) FILTER (NOT is_header) - n_accepted AS n_rejected
FROM csv_files LEFT JOIN lines USING (file_id) LEFT JOIN headers USING (file_id)
GROUP BY file_id, csv_files.dataset
