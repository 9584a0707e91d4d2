WITH good AS (
    SELECT file_name, line_no, series, downloaded_on,
           fields[list_position(names, 'RegionName')] AS name,
           nullif(fields[coalesce(list_position(names, 'State'),
                                  list_position(names, 'StateName'))], '') AS state,
           nullif(fields[list_position(names, 'Metro')], '') AS metro,
           nullif(fields[list_position(names, 'CountyName')], '') AS county
    FROM judged_lines
    WHERE reason IS NULL
)
SELECT file_name, line_no, series, downloaded_on,
       if(series = 'home_value' AND length(name) < 5, lpad(name, 5, '0'), name) AS region,
       state, metro, county, month, try_cast(field AS DOUBLE) AS amount
FROM good JOIN month_fields USING (file_name, line_no)
