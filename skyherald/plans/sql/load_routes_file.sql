SELECT position AS id, f[1] AS airline, try_cast(f[2] AS BIGINT) AS airline_id,
       f[3] AS source_airport, try_cast(f[4] AS BIGINT) AS source_airport_id,
       f[5] AS destination_airport, try_cast(f[6] AS BIGINT) AS destination_airport_id,
       f[7] AS codeshare, try_cast(f[8] AS INTEGER) AS stops, f[9] AS equipment
FROM $judged_lines
WHERE file_name = 'routes.dat' AND reason IS NULL AND f[4] IS NOT NULL AND f[6] IS NOT NULL
