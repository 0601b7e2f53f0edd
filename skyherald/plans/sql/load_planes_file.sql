SELECT position AS id, f[1] AS name, f[2] AS iata, f[3] AS icao
FROM $judged_lines
WHERE file_name = 'planes.dat' AND reason IS NULL
