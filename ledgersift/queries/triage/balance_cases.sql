SELECT * EXCLUDE (is_case) FROM $signal_tallies WHERE is_case
