WITH targets(prefix, target_table) AS (
    VALUES ('home_value_', 'zip_values_long'), ('sale_price_', 'sale_price_long'),
           ('list_price_', 'list_price_long'), ('price_cut_', 'price_cut_long')
),
newest AS (
    SELECT *, fields[list_position(names, 'RegionName')] AS name,
           if(target_table = 'zip_values_long' AND length(name) < 5, lpad(name, 5, '0'), name)
               AS region
    FROM judged_lines JOIN targets ON starts_with(file_name, prefix)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY target_table, region
                               ORDER BY downloaded_on DESC, file_name DESC, line_no DESC) = 1
)
SELECT target_table, region, month, try_cast(field AS DOUBLE) AS amount,
       nullif(fields[coalesce(list_position(names, 'State'),
                              list_position(names, 'StateName'))], '') AS state,
       nullif(fields[list_position(names, 'Metro')], '') AS metro,
       nullif(fields[list_position(names, 'CountyName')], '') AS county,
       file_name, downloaded_on
FROM newest JOIN month_fields USING (file_name, line_no)
