SELECT geography, month,
       100 * median_value / first_value(median_value) OVER (PARTITION BY geography ORDER BY month)
           AS index_100
FROM geography_trend
WHERE geography <> 'state'
