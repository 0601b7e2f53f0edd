SELECT airport_id AS id, name
FROM $top_destinations_by_country
WHERE country = 'United States' AND name IS NOT NULL
