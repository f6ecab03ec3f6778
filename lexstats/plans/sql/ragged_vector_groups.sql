-- Groups whose count vectors disagree in length.
SELECT group_key, min(len(vec))::BIGINT AS min_len, max(len(vec))::BIGINT AS max_len,
       count(DISTINCT len(vec))::BIGINT AS lengths, count(vec)::BIGINT AS vectors
FROM count_vectors WHERE vec IS NOT NULL
GROUP BY group_key
HAVING count(DISTINCT len(vec)) >= 2
