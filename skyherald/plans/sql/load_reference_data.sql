WITH fates AS (
    SELECT file_name,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN file_name = 'routes.dat' AND (f[4] IS NULL OR f[6] IS NULL) THEN 'dropped'
                ELSE 'stored' END AS fate
    FROM $judged_lines
)
SELECT table_name, count(fate) AS rows_read,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate = 'dropped') AS rows_dropped,
       count(*) FILTER (fate = 'stored') AS rows_stored
FROM unnest(['countries', 'airlines', 'airports', 'planes', 'routes']) loaded(table_name)
LEFT JOIN fates ON file_name = table_name || '.dat'
GROUP BY table_name
UNION ALL
SELECT 'flights', total_routes, 0, total_routes - joinable_routes, joinable_routes
FROM $route_diagnostics
