SELECT metro, direction,
       row_number() OVER (PARTITION BY metro, direction
                          ORDER BY if(direction = 'weakest', yoy_growth, -yoy_growth),
                                   region_name) AS place,
       zip_code, home_value, yoy_growth
FROM (SELECT *, unnest(['strongest', 'weakest']) AS direction
      FROM growth JOIN latest USING (month)
      WHERE metro IS NOT NULL AND yoy_growth IS NOT NULL)
QUALIFY place <= 5
