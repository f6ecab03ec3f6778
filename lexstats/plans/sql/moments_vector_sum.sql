-- Saved count triples summed position-wise per word.
SELECT word, [sum(para_count)::BIGINT, sum(total_count)::BIGINT, sum(sum_squares)::BIGINT] AS vec
FROM saved_stats
WHERE para_count IS NOT NULL AND total_count IS NOT NULL AND sum_squares IS NOT NULL
GROUP BY word
