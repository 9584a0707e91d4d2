SELECT * RENAME (amount AS price_cut_share) FROM cut_cells
