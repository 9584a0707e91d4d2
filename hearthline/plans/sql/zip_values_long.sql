SELECT * EXCLUDE (region_name) FROM zip_cells
