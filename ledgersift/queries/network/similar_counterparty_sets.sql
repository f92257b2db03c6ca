WITH paid AS (SELECT DISTINCT nameorig, namedest FROM $outgoing WHERE nameorig IS NOT NULL AND namedest IS NOT NULL),
sets AS (SELECT *, count(*) OVER (PARTITION BY nameorig) AS size FROM paid QUALIFY size >= 5)
SELECT a.nameorig AS account_a, b.nameorig AS account_b, count(*) AS shared_receivers,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b USING (namedest)
WHERE a.nameorig < b.nameorig
GROUP BY a.nameorig, b.nameorig, a.size, b.size
HAVING similarity >= 0.6::DOUBLE
