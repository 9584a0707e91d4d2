SELECT zip_code,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'dropped'
            ELSE 'moved' END AS change_type,
       o.state AS old_state, n.state AS new_state, o.metro AS old_metro, n.metro AS new_metro,
       o.county AS old_county, n.county AS new_county
FROM (FROM zips WHERE side = 'old') o FULL JOIN (FROM zips WHERE side = 'new') n USING (zip_code)
WHERE change_type <> 'moved' OR o.state IS DISTINCT FROM n.state
   OR o.metro IS DISTINCT FROM n.metro OR o.county IS DISTINCT FROM n.county
