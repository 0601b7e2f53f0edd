SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS iata,
       f[6] AS icao, try_cast(f[7] AS DOUBLE) AS latitude, try_cast(f[8] AS DOUBLE) AS longitude,
       try_cast(f[9] AS INTEGER) AS altitude, try_cast(f[10] AS DOUBLE) AS timezone, f[11] AS dst,
       f[12] AS tz_database_time_zone, f[13] AS type, f[14] AS source
FROM $judged_lines
WHERE file_name = 'airports.dat' AND reason IS NULL
