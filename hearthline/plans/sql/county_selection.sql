SELECT *, county_label IS NOT DISTINCT FROM 'Dunmarrow' AS is_selected
FROM (SELECT 'map' AS panel, zip_code AS item, county_label, yoy_growth AS measure
      FROM state_rows JOIN latest USING (month)
      WHERE is_focus_metro AND county_label = 'Dunmarrow'
      UNION ALL SELECT 'boom', zip_code, county_label, multiple FROM focus_boom
      UNION ALL SELECT 'offpeak', county, county_label, off_peak FROM county_peaks)
