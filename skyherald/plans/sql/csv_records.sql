WITH cut AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS position,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_quoted_well,
           regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS raw,
           CASE file_name WHEN 'countries.dat' THEN '' ELSE '\N' END AS null_marker
    FROM import_lines
)
SELECT line_id, file_name, line, position, is_quoted_well,
       [CASE WHEN r = null_marker THEN NULL
             WHEN r LIKE '"%' THEN replace(r[2:length(r) - 1], '""', '"')
             ELSE r END FOR r IN raw] AS f
FROM cut
