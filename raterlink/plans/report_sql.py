"""Reference SQL for the summary, audit and change-feed queries (DuckDB dialect)."""

from raterlink.plans.neighbor_sql import CURRENT_RATINGS_CTE, SIMILARITY_CTE, CANDIDATES_CTE

_W = "WITH " + CURRENT_RATINGS_CTE

CATALOG_LATEST_CTE = """
latest AS (
  SELECT product_id, name, category, listed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY listed_at DESC, name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM products
  ) r WHERE rn = 1
)
"""

DEDUPE_RATINGS_SQL = _W + "SELECT user_id, product_id, rating, seq, rated_at FROM c"

DATASET_COUNTS_SQL = _W + """
SELECT (SELECT count(*) FROM ratings) AS rating_rows, (SELECT count(*) FROM c) AS clean_ratings,
       (SELECT count(DISTINCT user_id) FROM c) AS users, (SELECT count(DISTINCT product_id) FROM c) AS rated_products,
       (SELECT count(*) FROM products) AS catalog_rows, (SELECT count(DISTINCT product_id) FROM products) AS catalog_products
"""

USER_HISTORY_SQL = _W + """
SELECT user_id, list({'product_id': product_id, 'rating': rating} ORDER BY product_id) AS history, count(*) AS n
FROM c GROUP BY user_id
"""

SPLIT_RATINGS_SQL = _W + """
SELECT user_id, product_id, rating, CASE WHEN is_train THEN 'train' ELSE 'test' END AS part FROM labelled
"""

CATALOG_LATEST_SQL = "WITH " + CATALOG_LATEST_CTE + "SELECT * FROM latest"

RATED_MASK_SQL = _W + "SELECT user_id, product_id FROM c WHERE rating >= 0.5"

PAIR_LOAD_BY_PRODUCT_SQL = _W + """,
per AS (SELECT product_id, count(DISTINCT user_id) AS raters FROM train GROUP BY product_id),
p AS (SELECT product_id, raters, CAST(raters * (raters - 1) / 2 AS BIGINT) AS pairs FROM per)
SELECT product_id, raters, pairs,
       CASE WHEN sum(pairs) OVER () > 0 THEN pairs / sum(pairs) OVER () END AS share
FROM p
"""

CATALOG_NAME_GROUPS_SQL = "WITH " + CATALOG_LATEST_CTE + r"""
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS key, count(*) AS ids, min(product_id) AS sample_id
FROM latest WHERE name IS NOT NULL GROUP BY 1
"""

PRODUCT_POPULARITY_SQL = _W + "," + CATALOG_LATEST_CTE + """
SELECT r.product_id, r.raw_rows, coalesce(cc.n, 0) AS n, cc.mean_rating, latest.name
FROM (SELECT product_id, count(*) AS raw_rows FROM ratings GROUP BY product_id) r
LEFT JOIN (SELECT product_id, count(*) AS n, avg(rating) AS mean_rating FROM c GROUP BY product_id) cc
  ON cc.product_id = r.product_id
LEFT JOIN latest ON latest.product_id = r.product_id
"""

RATING_DISTRIBUTION_SQL = _W + """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM c) AS share FROM c GROUP BY rating
"""

USER_ACTIVITY_SQL = _W + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM c GROUP BY user_id
"""

COLD_START_USERS_SQL = _W + """
SELECT user_id, count(*) AS test_rows FROM test
WHERE user_id NOT IN (SELECT user_id FROM train) GROUP BY user_id
"""

NEIGHBOR_COVERAGE_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + SIMILARITY_CTE + """,
deg AS (SELECT u, count(*) AS d FROM (SELECT user_a AS u FROM sim UNION ALL SELECT user_b AS u FROM sim) x GROUP BY u)
SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(DISTINCT user_id) FROM train) AS train_users,
       (SELECT count(DISTINCT product_id) FROM train) AS train_products, (SELECT count(*) FROM sim) AS qualifying_pairs,
       (SELECT count(*) FROM deg) AS users_with_neighbors, (SELECT count(*) FROM deg WHERE d > 200) AS users_over_200
"""

RECOMMENDATION_COVERAGE_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + SIMILARITY_CTE + "," + CANDIDATES_CTE + """
SELECT (SELECT count(DISTINCT user_id) FROM c) AS users,
       (SELECT count(DISTINCT user_id) FROM top5) AS users_with_recs,
       (SELECT count(DISTINCT product_id) FROM top5) AS products_recommended,
       (SELECT count(DISTINCT product_id) FROM top5) / (SELECT count(DISTINCT product_id) FROM c) AS coverage
"""

UPDATES_CTE = """
ev AS (
  SELECT update_id, user_id, product_id, rating, action, updated_at, count(*) AS copies
  FROM rating_updates GROUP BY ALL
),
cat AS (
  SELECT *, CASE WHEN lower(trim(action)) = 'set' AND rating IS NOT NULL THEN 'set'
                 WHEN lower(trim(action)) = 'remove' THEN 'remove' ELSE 'invalid' END AS category
  FROM ev
)
"""

UPDATES_AUDIT_SQL = "WITH " + UPDATES_CTE + """,
flagged AS (
  SELECT c1.*, coalesce(c1.updated_at < (SELECT max(c2.updated_at) FROM cat c2 WHERE c2.update_id < c1.update_id), false) AS late
  FROM cat c1
)
SELECT category, count(*) AS events, sum(copies - 1) AS repeats, count(*) FILTER (WHERE late) AS late
FROM flagged GROUP BY category
"""

RATINGS_MERGE_SQL = "WITH " + CURRENT_RATINGS_CTE + "," + UPDATES_CTE + """,
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM cat WHERE category <> 'invalid'
  ) r WHERE rn = 1
)
SELECT coalesce(c.user_id, w.user_id) AS user_id, coalesce(c.product_id, w.product_id) AS product_id,
       CASE WHEN w.category = 'set' THEN w.rating ELSE c.rating END AS rating
FROM c FULL OUTER JOIN win w ON c.user_id = w.user_id AND c.product_id = w.product_id
WHERE coalesce(w.category, 'keep') <> 'remove'
"""

CURRENT_USER_MEANS_SQL = _W + "SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM c GROUP BY user_id"

HOURLY_PRODUCT_COUNTS_SQL = """
SELECT product_id, date_trunc('hour', rated_at) AS window_start, count(*) AS n, count(rating) AS rated,
       avg(rating) AS mean_rating
FROM (SELECT DISTINCT user_id, product_id, rating, seq, rated_at, channel, note FROM ratings WHERE rated_at IS NOT NULL) e
GROUP BY 1, 2
"""

DAILY_TOP_PRODUCTS_SQL = """
SELECT day, rank, product_id, n FROM (
  SELECT day, product_id, n, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, product_id) AS INTEGER) AS rank
  FROM (
    SELECT CAST(rated_at AS DATE) AS day, product_id, count(*) AS n
    FROM (SELECT DISTINCT user_id, product_id, rating, seq, rated_at, channel, note FROM ratings
          WHERE rated_at IS NOT NULL AND rating IS NOT NULL) e
    GROUP BY 1, 2
  ) d
) r WHERE rank <= 10
"""

LATE_RATINGS_SQL = """
WITH e AS (SELECT DISTINCT * FROM ratings),
f AS (SELECT user_id, product_id, min(seq) AS first_seq FROM e GROUP BY ALL),
m AS (SELECT e.*, CASE WHEN seq = first_seq THEN rated_at END AS mark FROM e JOIN f USING (user_id, product_id)),
k AS (SELECT seq, max(mark) AS kmax FROM m GROUP BY seq),
w AS (SELECT seq, max(kmax) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM k)
SELECT m.user_id, m.product_id, m.rating, m.seq, m.rated_at, w.watermark
FROM m JOIN w USING (seq)
WHERE m.rated_at < w.watermark - INTERVAL 24 HOURS
"""
