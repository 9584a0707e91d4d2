SELECT * EXCLUDE (from_feed) FROM merged_cells
