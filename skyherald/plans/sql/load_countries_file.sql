SELECT position AS id, f[1] AS name, f[2] AS iso_code, f[3] AS dafif_code
FROM $judged_lines
WHERE file_name = 'countries.dat' AND reason IS NULL
