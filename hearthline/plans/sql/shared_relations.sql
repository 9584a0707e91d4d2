-- Relations that the queries in the sql folders build on. Unused ones are not evaluated.
WITH zips AS NOT MATERIALIZED (
    SELECT * RENAME (county_name AS county),
           lpad(region_name::TEXT, greatest(5, length(region_name::TEXT))::INT, '0') AS zip_code
    FROM (SELECT 'new' AS side, * FROM zip_values
          UNION ALL BY NAME
          SELECT 'old' AS side, * FROM zip_values_prior)
),
all_zip_cells AS NOT MATERIALIZED (
    SELECT side, region_name, zip_code, state, metro, county,
           strptime(label, 'm%Y_%m_%d')::DATE AS month, home_value
    FROM zips UNPIVOT (home_value FOR label IN (COLUMNS('^m[0-9]{4}_')))
    WHERE isfinite(home_value)
),
zip_cells AS (SELECT * EXCLUDE (side) FROM all_zip_cells WHERE side = 'new'),
prior_cells AS (SELECT * EXCLUDE (side) FROM all_zip_cells WHERE side = 'old'),
zip_months AS (
    SELECT strptime(column_name, 'm%Y_%m_%d')::DATE AS month
    FROM (DESCRIBE zip_values)
    WHERE regexp_matches(column_name, '^m[0-9]{4}_')
),
markets AS NOT MATERIALIZED (
    SELECT 'metro_sale_prices' AS dataset, * FROM metro_sale_prices
    UNION ALL BY NAME SELECT 'metro_list_prices' AS dataset, * FROM metro_list_prices
    UNION ALL BY NAME SELECT 'metro_price_cuts' AS dataset, * FROM metro_price_cuts
),
market_cells AS (
    SELECT dataset, region_name AS metro, region_type, state_name AS state,
           strptime(label, 'm%Y_%m_%d')::DATE AS month, amount
    FROM markets UNPIVOT (amount FOR label IN (COLUMNS('^m[0-9]{4}_')))
    WHERE isfinite(amount)
),
sale_cells AS (SELECT * EXCLUDE (dataset) FROM market_cells WHERE dataset = 'metro_sale_prices'),
list_cells AS (SELECT * EXCLUDE (dataset) FROM market_cells WHERE dataset = 'metro_list_prices'),
cut_cells AS (SELECT * EXCLUDE (dataset) FROM market_cells WHERE dataset = 'metro_price_cuts'),
staged AS (
    SELECT *, state = 'KV' AS is_focus_state, starts_with(metro, 'Kelvarra') AS is_focus_metro
    FROM zip_cells
    WHERE home_value > 10000
),
growth AS (
    SELECT *,
           lag(home_value, 12) OVER w AS value_prior_year,
           (home_value - lag(home_value, 12) OVER w) / lag(home_value, 12) OVER w AS yoy_growth,
           avg(home_value) OVER (w ROWS 11 PRECEDING) AS value_12mo_avg,
           home_value / first_value(home_value) OVER w AS index_vs_start,
           abs(home_value / lag(home_value) OVER w - 1) AS mom_change
    FROM staged
    WINDOW w AS (PARTITION BY region_name ORDER BY month)
),
state_rows AS (
    SELECT zip_code, county, metro, is_focus_metro, month, home_value, yoy_growth, value_12mo_avg,
           index_vs_start, mom_change,
           coalesce(c.county_label, replace(county, ' County', '')) AS county_label,
           c.county_name IS NOT NULL AS is_core_county
    FROM growth LEFT JOIN core_counties c ON c.county_name = county
    WHERE is_focus_state
),
latest AS (SELECT max(month) AS month FROM staged),
metro_medians AS (
    SELECT metro, month, count(*) AS zips, median(home_value) AS median_value,
           quantile_disc(home_value, 0.5) AS lower_median
    FROM staged
    WHERE metro IS NOT NULL
    GROUP BY ALL
),
peers AS (
    SELECT metro, count(DISTINCT region_name) AS zips
    FROM staged
    WHERE metro IS NOT NULL
    GROUP BY metro
    ORDER BY zips DESC, metro
    LIMIT 50
),
peer_ranks AS (
    SELECT metro, month, (lower_median - prior) / prior AS yoy,
           rank() OVER (PARTITION BY month ORDER BY (lower_median - prior) / prior DESC) AS place
    FROM (SELECT *, lag(lower_median, 12) OVER (PARTITION BY metro ORDER BY month) AS prior
          FROM metro_medians SEMI JOIN peers USING (metro))
    WHERE prior IS NOT NULL
),
geography_trend AS (
    SELECT month, geography, quantile_disc(home_value, 0.5) AS median_value
    FROM (SELECT 'nation' AS geography, * FROM staged
          UNION ALL SELECT 'state', * FROM staged WHERE is_focus_state
          UNION ALL SELECT 'metro', * FROM staged WHERE is_focus_metro)
    GROUP BY ALL
),
benchmark_mart AS (
    SELECT m.*, r.yoy AS focus_yoy, r.place AS focus_yoy_rank
    FROM (SELECT month,
                 max(median_value) FILTER (geography = 'metro') AS focus_median,
                 max(median_value) FILTER (geography = 'state') AS state_median,
                 max(median_value) FILTER (geography = 'nation') AS nation_median
          FROM geography_trend
          GROUP BY month) m
    LEFT JOIN peer_ranks r ON r.month = m.month AND starts_with(r.metro, 'Kelvarra')
),
spread AS (
    SELECT metro, month, s.amount AS median_sale_price, l.amount AS median_list_price,
           c.amount AS price_cut_share, s.amount / nullif(l.amount, 0) AS sale_to_list_ratio
    FROM sale_cells s
    FULL JOIN list_cells l USING (metro, month)
    FULL JOIN cut_cells c USING (metro, month)
),
focus_spread AS (SELECT * FROM spread WHERE metro IN ('Kelvarra, KV', 'Whole Nation')),
county_medians AS (
    SELECT county, county_label, month, median(home_value) AS median_value
    FROM state_rows
    WHERE is_focus_metro AND county IS NOT NULL
    GROUP BY ALL
),
county_peaks AS (
    SELECT county, county_label,
           first(month ORDER BY median_value DESC, month) AS peak_month,
           max(median_value) AS peak_value,
           max(month) AS current_month,
           arg_max(median_value, month) AS current_value,
           current_value / peak_value - 1 AS off_peak
    FROM county_medians
    GROUP BY county, county_label
),
multiples AS (
    SELECT zip_code, b.metro, b.county, b.is_focus_state AND b.is_focus_metro AS in_focus,
           b.home_value AS base_value, n.home_value AS current_value,
           n.home_value / b.home_value AS multiple
    FROM staged b JOIN staged n USING (zip_code)
    WHERE b.month = DATE '2012-01-31' AND n.month = (SELECT month FROM latest)
),
focus_boom AS (
    SELECT zip_code, coalesce(c.county_label, replace(county, ' County', '')) AS county_label,
           base_value, current_value, multiple
    FROM multiples LEFT JOIN core_counties c ON c.county_name = county
    WHERE in_focus
),
updates AS (
    SELECT DISTINCT * RENAME (county_name AS county, month_end AS month),
           lpad(region_name::TEXT, greatest(5, length(region_name::TEXT))::INT, '0') AS zip_code
    FROM value_feed
),
winners AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (PARTITION BY zip_code, month
                               ORDER BY published_at DESC, update_id DESC) = 1
),
valid_winners AS (SELECT * FROM winners WHERE isfinite(home_value) AND home_value > 10000),
merged_cells AS (
    SELECT zip_code, state, metro, county, month, home_value, false AS from_feed
    FROM zip_cells ANTI JOIN winners USING (zip_code, month)
    UNION ALL
    SELECT zip_code, state, metro, county, month, home_value, true
    FROM winners
    WHERE isfinite(home_value)
),
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
                THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)]
           END AS fields
    FROM (SELECT DISTINCT * FROM download_lines)
),
header_names AS (
    SELECT *,
           name IN ('RegionID', 'SizeRank', 'RegionName', 'RegionType', 'StateName', 'State',
                    'City', 'Metro', 'CountyName') AS is_id,
           CASE WHEN regexp_full_match(name, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(name AS DATE) END AS month
    FROM (SELECT file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
          FROM records
          WHERE line_no = 1 AND line_text <> '')
),
headers AS (
    SELECT file_name,
           list(name ORDER BY place) AS names,
           count(DISTINCT month) AS months, min(month) AS first_month, max(month) AS last_month,
           CASE WHEN count(DISTINCT name) < count(*) THEN 'repeated_name'
                WHEN NOT bool_or(name = 'RegionName') THEN 'no_region'
                WHEN bool_or(NOT is_id AND month IS NULL) THEN 'stray_column'
                WHEN count(month) = 0 THEN 'no_months'
                ELSE 'ok' END AS status
    FROM header_names
    GROUP BY file_name
),
month_fields AS (
    SELECT file_name, line_no, place, month, field,
           regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') AS is_decimal
    FROM (SELECT file_name, line_no, unnest(fields) AS field,
                 generate_subscripts(fields, 1) AS place
          FROM records)
    JOIN header_names USING (file_name, place)
    WHERE line_no <> 1 AND month IS NOT NULL AND field <> ''
),
judged_lines AS (
    SELECT r.*, h.names,
           CASE WHEN h.status IS DISTINCT FROM 'ok' THEN 'header'
                WHEN coalesce(line_text, '') = '' THEN 'empty'
                WHEN len(fields) IS DISTINCT FROM len(h.names) THEN 'shape'
                WHEN fields[list_position(h.names, 'RegionName')] = '' THEN 'no_region'
                WHEN EXISTS (FROM month_fields f
                             WHERE f.file_name = r.file_name AND f.line_no = r.line_no
                               AND NOT is_decimal) THEN 'number'
           END AS reason
    FROM records r LEFT JOIN headers h USING (file_name)
    WHERE line_no <> 1
)
