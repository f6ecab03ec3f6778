-- Position-wise sum of the weight vectors of group g-all.
WITH g AS (
    SELECT min(len(vec)) AS min_n, max(len(vec)) AS max_n FROM weight_vectors WHERE group_key = 'g-all' 
),
elems AS (
    SELECT generate_subscripts(vec, 1) AS pos, unnest(vec) AS x FROM weight_vectors WHERE vec IS NOT NULL AND group_key = 'g-all'
),
pos_sums AS (
    SELECT pos, sum(x)::DOUBLE AS s FROM elems GROUP BY pos
),
sums AS (
    SELECT list(s ORDER BY pos) AS v FROM pos_sums 
)
SELECT CASE WHEN g.max_n IS NULL OR g.max_n = 0 THEN []::DOUBLE[]
            WHEN g.min_n <> g.max_n THEN NULL
            ELSE s.v END AS vec
FROM g, sums s
