WITH spellings (place, name, zips) AS (
    SELECT 'state', state, count(*) FROM zip_values GROUP BY state
    UNION ALL SELECT 'metro', metro, count(*) FROM zip_values GROUP BY metro
    UNION ALL SELECT 'county', county_name, count(*) FROM zip_values GROUP BY county_name
)
SELECT *, first(name) OVER w AS usual_name, first(zips) OVER w AS usual_zips
FROM spellings
WINDOW w AS (PARTITION BY place, lower(trim(name, ' ')) ORDER BY zips DESC, length(name), name)
QUALIFY name <> usual_name
