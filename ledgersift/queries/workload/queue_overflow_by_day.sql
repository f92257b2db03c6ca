SELECT day_start_step, count(*) AS cases, count(*) FILTER (day_rank <= 200) AS queued_cases,
       count(*) FILTER (day_rank > 200) AS cut_cases,
       coalesce(sum(total_amount::DECIMAL(38, 2)) FILTER (day_rank > 200), 0)::DOUBLE AS cut_amount,
       count(*) FILTER (day_rank > 200 AND impossible_count > 0) AS cut_impossible_cases,
       arg_max(total_amount, day_rank) FILTER (day_rank <= 200) AS last_queued_amount,
       max(total_amount) FILTER (day_rank > 200) AS largest_cut_amount
FROM $ranked_cases
GROUP BY day_start_step
