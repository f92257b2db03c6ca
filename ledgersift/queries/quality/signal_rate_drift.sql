WITH hours AS (
    SELECT step, count(*) AS out_rows, count(*) FILTER (oldbalanceorg = 0 AND amount > 0) AS impossible_rows
    FROM $outgoing WHERE step IS NOT NULL GROUP BY step
),
pooled AS (
    SELECT *, sum(out_rows) OVER week AS week_rows, sum(impossible_rows) OVER week AS week_signals
    FROM hours
    WINDOW week AS (ORDER BY step RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT step, out_rows, impossible_rows, impossible_rows / out_rows AS impossible_rate,
       week_signals / week_rows AS baseline_rate,
       coalesce(impossible_rows >= 10 AND impossible_rows * week_rows >= 2 * week_signals * out_rows, false) AS is_surge
FROM pooled
