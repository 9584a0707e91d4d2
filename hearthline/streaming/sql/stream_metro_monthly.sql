SELECT metro, month, count(*) AS zips, avg(home_value) AS mean_value,
       median(home_value) AS median_value
FROM valid_winners
WHERE metro IS NOT NULL
GROUP BY ALL
