-- Position-wise sums of weight vectors per group.
WITH g AS (
    SELECT group_key, min(len(vec)) AS min_n, max(len(vec)) AS max_n FROM weight_vectors  GROUP BY group_key
),
elems AS (
    SELECT group_key, generate_subscripts(vec, 1) AS pos, unnest(vec) AS x FROM weight_vectors WHERE vec IS NOT NULL 
),
pos_sums AS (
    SELECT group_key, pos, sum(x)::DOUBLE AS s FROM elems GROUP BY group_key, pos
),
sums AS (
    SELECT group_key, list(s ORDER BY pos) AS v FROM pos_sums GROUP BY group_key
)
SELECT g.group_key, CASE WHEN g.max_n IS NULL OR g.max_n = 0 THEN []::DOUBLE[]
            WHEN g.min_n <> g.max_n THEN NULL
            ELSE s.v END AS vec
FROM g LEFT JOIN sums s ON g.group_key = s.group_key
