SELECT * EXCLUDE (input) FROM best_rows_by_input WHERE input = 'catalog'
