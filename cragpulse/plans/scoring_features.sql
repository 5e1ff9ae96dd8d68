SELECT * FROM {scoring_rows} s
