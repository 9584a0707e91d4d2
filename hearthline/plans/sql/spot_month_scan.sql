WITH spot AS (
    SELECT file_name, min(place) AS place
    FROM header_names
    WHERE name IN ('2010-06-30', '2020-06-30', '2026-06-30')
    GROUP BY file_name, name
)
SELECT downloaded_on, month, count(*) AS observations,
       median(try_cast(field AS DOUBLE)) AS median_value
FROM judged_lines
JOIN month_fields USING (file_name, line_no)
JOIN spot USING (file_name, place)
WHERE series = 'home_value' AND len(fields) = len(names)
  AND is_decimal AND try_cast(field AS DOUBLE) > 10000
GROUP BY ALL
