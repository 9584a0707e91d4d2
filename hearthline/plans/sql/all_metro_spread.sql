SELECT s.*, (price_cut_share - n.amount) * 100 AS cut_gap_pp
FROM spread s LEFT JOIN cut_cells n ON n.month = s.month AND n.metro = 'Whole Nation'
