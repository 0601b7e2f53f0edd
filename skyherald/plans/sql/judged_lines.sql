WITH tested AS (
    SELECT *,
           [x IS NULL OR regexp_full_match(x, ' *[+-]?[0-9]+ *')
                AND try_cast(trim(x) AS BIGINT) IS NOT NULL FOR x IN f] AS is_long,
           [x IS NULL OR regexp_full_match(x, ' *[+-]?[0-9]+ *')
                AND try_cast(trim(x) AS INTEGER) IS NOT NULL FOR x IN f] AS is_int,
           [x IS NULL OR regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(try_cast(trim(x) AS DOUBLE)), false) FOR x IN f] AS is_double
    FROM $csv_records
), faulted AS (
    SELECT line_id, file_name, line, position, f,
           CASE file_name
               WHEN 'countries.dat' THEN CASE
                   WHEN NOT is_quoted_well OR len(f) != 3 THEN 'malformed'
                   WHEN f[1] IS NULL THEN 'missing_value'
                   WHEN length(f[2]) > 2 OR length(f[3]) > 3 THEN 'too_long' END
               WHEN 'airlines.dat' THEN CASE
                   WHEN NOT is_quoted_well OR len(f) != 8 THEN 'malformed'
                   WHEN NOT is_long[1] THEN 'bad_number'
                   WHEN f[1] IS NULL THEN 'missing_value'
                   WHEN length(f[4]) > 10 OR length(f[5]) > 10 OR length(f[8]) > 1 THEN 'too_long' END
               WHEN 'airports.dat' THEN CASE
                   WHEN NOT is_quoted_well OR len(f) != 14 THEN 'malformed'
                   WHEN NOT (is_long[1] AND is_double[7] AND is_double[8] AND is_int[9]
                             AND is_double[10]) THEN 'bad_number'
                   WHEN f[1] IS NULL THEN 'missing_value'
                   WHEN length(f[5]) > 3 OR length(f[6]) > 4 OR length(f[11]) > 1 THEN 'too_long' END
               WHEN 'planes.dat' THEN CASE
                   WHEN NOT is_quoted_well OR len(f) != 3 THEN 'malformed'
                   WHEN length(f[2]) > 10 OR length(f[3]) > 10 THEN 'too_long' END
               WHEN 'routes.dat' THEN CASE
                   WHEN NOT is_quoted_well OR len(f) != 9 THEN 'malformed'
                   WHEN NOT (is_long[2] AND is_long[4] AND is_long[6] AND is_int[8])
                       THEN 'bad_number' END
           END AS fault
    FROM tested
)
SELECT line_id, file_name, line, position, f,
       CASE WHEN fault IS NULL AND file_name IN ('airlines.dat', 'airports.dat')
                 AND row_number() OVER (PARTITION BY file_name, fault, try_cast(f[1] AS BIGINT)
                                        ORDER BY line_id) > 1
            THEN 'duplicate_id' ELSE fault END AS reason
FROM faulted
