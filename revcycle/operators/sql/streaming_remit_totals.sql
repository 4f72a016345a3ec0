SELECT * FROM remit_line_totals
