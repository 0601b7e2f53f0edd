SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS alias, f[4] AS iata, f[5] AS icao,
       f[6] AS callsign, f[7] AS country, f[8] AS active
FROM $judged_lines
WHERE file_name = 'airlines.dat' AND reason IS NULL
