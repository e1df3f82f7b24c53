"""Reference SQL for the neighbourhood queries, as plain SQL over the tables.

Each constant states what one query returns, written the direct way (a full
self-join on product, window ranks) over views named after the tables.  It
runs in DuckDB or Spark SQL and serves as a test oracle at small scale; the
Spark jobs compute the same results with plans that hold at large scale.
"""

# Current ratings (last loaded wins), and the md5-based train/test split.
CURRENT_RATINGS_CTE = """
c AS (
  SELECT user_id, product_id, rating, seq, rated_at FROM (
    SELECT user_id, product_id, rating, seq, rated_at,
           row_number() OVER (PARTITION BY user_id, product_id
                              ORDER BY seq DESC, rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL
  ) ranked WHERE rn = 1
),
labelled AS (
  SELECT user_id, product_id, rating,
         substr(md5(concat(CAST(user_id AS VARCHAR), ':', CAST(product_id AS VARCHAR))), 1, 8)
           < 'b3333333' AS is_train
  FROM c
),
train AS (SELECT user_id, product_id, rating FROM labelled WHERE is_train),
test AS (SELECT user_id, product_id, rating FROM labelled WHERE NOT is_train)
"""

SIMILARITY_CTE = """
sim AS (
  SELECT user_a, user_b,
         CASE WHEN sqrt(na) * sqrt(nb) = 0 THEN 0.0 ELSE dot / (sqrt(na) * sqrt(nb)) END AS similarity,
         n_common
  FROM (
    SELECT a.user_id AS user_a, b.user_id AS user_b,
           sum(a.rating * b.rating) AS dot, sum(a.rating * a.rating) AS na,
           sum(b.rating * b.rating) AS nb, count(*) AS n_common
    FROM train a JOIN train b ON a.product_id = b.product_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id
  ) s WHERE n_common >= 10
),
edges AS (
  SELECT user_a AS user_id, user_b AS neighbor_id, similarity, n_common FROM sim
  UNION ALL
  SELECT user_b AS user_id, user_a AS neighbor_id, similarity, n_common FROM sim
),
nb AS (
  SELECT * FROM (
    SELECT user_id, neighbor_id, similarity, n_common,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
    FROM edges
  ) r WHERE rank <= 200
),
means AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM train GROUP BY user_id)
"""

CANDIDATES_CTE = """
cand AS (
  SELECT nb.user_id, tr.product_id,
         sum(nb.similarity * tr.rating) / sum(nb.similarity) AS score, count(*) AS support
  FROM nb JOIN train tr ON tr.user_id = nb.neighbor_id
  GROUP BY nb.user_id, tr.product_id
  HAVING sum(nb.similarity) <> 0
),
top5 AS (
  SELECT * FROM (
    SELECT user_id, product_id, score,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank
    FROM cand
  ) r WHERE rank <= 5
),
catalog AS (
  SELECT product_id, name FROM (
    SELECT product_id, name,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY listed_at DESC, name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM products
  ) r WHERE rn = 1
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CO_RATINGS_SQL = _with(CURRENT_RATINGS_CTE) + """
SELECT a.user_id AS user_a, b.user_id AS user_b, a.product_id, a.rating AS rating_a, b.rating AS rating_b
FROM train a JOIN train b ON a.product_id = b.product_id AND a.user_id < b.user_id
"""

USER_SIMILARITY_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE) + """
SELECT user_a, user_b, similarity, n_common FROM sim
"""

TOP_NEIGHBORS_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE) + """
SELECT user_id, neighbor_id, rank, similarity, n_common FROM nb
"""

USER_MEANS_SQL = _with(CURRENT_RATINGS_CTE) + """
SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM train GROUP BY user_id
"""

PREDICT_RATINGS_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE) + """,
contrib AS (
  SELECT t.user_id, t.product_id,
         sum(nb.similarity * (tr.rating - m.mean_rating)) AS num, sum(abs(nb.similarity)) AS den
  FROM test t
  JOIN nb ON nb.user_id = t.user_id
  JOIN train tr ON tr.user_id = nb.neighbor_id AND tr.product_id = t.product_id
  JOIN means m ON m.user_id = nb.neighbor_id
  GROUP BY t.user_id, t.product_id
)
SELECT t.user_id, t.product_id,
       CASE WHEN mu.mean_rating IS NULL THEN 0.0
            WHEN c.den IS NULL OR c.den = 0 THEN mu.mean_rating
            ELSE mu.mean_rating + c.num / c.den END AS prediction,
       t.rating AS actual
FROM test t
LEFT JOIN contrib c ON c.user_id = t.user_id AND c.product_id = t.product_id
LEFT JOIN means mu ON mu.user_id = t.user_id
"""

NEIGHBORHOOD_SWEEP_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE) + """,
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(10, 201, 10) t(k)),
contrib AS (
  SELECT ks.k, t.user_id, t.product_id,
         sum(nb.similarity * (tr.rating - m.mean_rating)) AS num, sum(abs(nb.similarity)) AS den
  FROM test t
  JOIN nb ON nb.user_id = t.user_id
  JOIN ks ON nb.rank <= ks.k
  JOIN train tr ON tr.user_id = nb.neighbor_id AND tr.product_id = t.product_id
  JOIN means m ON m.user_id = nb.neighbor_id
  GROUP BY ks.k, t.user_id, t.product_id
),
pred AS (
  SELECT ks.k, t.rating AS actual,
         CASE WHEN mu.mean_rating IS NULL THEN 0.0
              WHEN c.den IS NULL OR c.den = 0 THEN mu.mean_rating
              ELSE mu.mean_rating + c.num / c.den END AS prediction
  FROM test t CROSS JOIN ks
  LEFT JOIN contrib c ON c.k = ks.k AND c.user_id = t.user_id AND c.product_id = t.product_id
  LEFT JOIN means mu ON mu.user_id = t.user_id
)
SELECT k, sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse, count(*) AS n
FROM pred GROUP BY k
"""

USER_MEAN_RMSE_SQL = _with(CURRENT_RATINGS_CTE) + """,
pred AS (
  SELECT t.rating AS actual, coalesce(m.mean_rating, 0.0) AS prediction
  FROM test t LEFT JOIN (SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY user_id) m
  ON m.user_id = t.user_id
)
SELECT sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       avg((prediction - actual) * (prediction - actual)) AS mse, count(*) AS n
FROM pred
"""

CANDIDATE_SCORES_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT user_id, product_id, score, support FROM cand
"""

CANDIDATE_SCORES_UNSEEN_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT user_id, product_id, score, support FROM cand
WHERE NOT EXISTS (SELECT 1 FROM train tr WHERE tr.user_id = cand.user_id AND tr.product_id = cand.product_id)
"""

RECOMMEND_TOP_N_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT user_id, rank, product_id, score FROM top5
"""

NAMED_TOP_N_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT t.user_id, t.rank, t.product_id, t.score, catalog.name
FROM top5 t LEFT JOIN catalog ON catalog.product_id = t.product_id
"""

NAMED_RECOMMENDATION_LISTS_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT u.user_id,
       coalesce(list(catalog.name ORDER BY t.rank) FILTER (WHERE t.rank IS NOT NULL), []) AS names
FROM (SELECT DISTINCT user_id FROM c) u
LEFT JOIN top5 t ON t.user_id = u.user_id
LEFT JOIN catalog ON catalog.product_id = t.product_id
GROUP BY u.user_id
"""

TARGET_USER_RECOMMENDATIONS_SQL = _with(CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE) + """
SELECT t.user_id, t.rank, t.product_id, t.score, catalog.name
FROM top5 t LEFT JOIN catalog ON catalog.product_id = t.product_id
WHERE t.user_id IN (SELECT user_id FROM target_users)
"""
