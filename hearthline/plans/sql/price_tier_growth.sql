SELECT metro, tier, count(*) AS zips, avg(base_value) AS avg_base, avg(multiple) AS avg_multiple,
       count(*) FILTER (multiple >= 3) AS tripled
FROM (SELECT *, 1 + 5 * (rank() OVER (PARTITION BY metro ORDER BY base_value) - 1)
                    // count(*) OVER (PARTITION BY metro) AS tier
      FROM multiples
      WHERE metro IS NOT NULL)
GROUP BY ALL
