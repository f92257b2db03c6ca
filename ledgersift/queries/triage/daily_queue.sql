SELECT * FROM $ranked_cases WHERE day_rank <= 200
