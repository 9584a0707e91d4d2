SELECT file_name, coalesce(status, 'no_header') AS status, coalesce(months, 0) AS months,
       first_month, last_month, data_lines
FROM (SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines
      FROM records
      GROUP BY file_name)
LEFT JOIN headers USING (file_name)
