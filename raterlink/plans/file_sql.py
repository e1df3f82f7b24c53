"""Reference SQL for the delivered-file queries (rating and catalog lines).

Plain SQL over views named after the lines tables; runs in DuckDB and states
what the Spark jobs return.
"""

RATING_LINES_CTE = r"""
l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t,
         suffix(line, chr(13)) AS crlf
  FROM rating_lines
),
firsts AS (SELECT file_name, arg_min(t, line_no) AS first_line FROM l GROUP BY file_name),
f AS (SELECT l.*, string_split(t, ',') AS fs, firsts.first_line FROM l JOIN firsts USING (file_name)),
k AS (
  SELECT *,
    CASE WHEN t = first_line THEN 'header'
         WHEN trim(t) = '' THEN 'empty'
         WHEN len(fs) < 3 THEN 'too_few_fields'
         WHEN NOT regexp_matches(trim(fs[1]), '^[+-]?[0-9]+$') OR TRY_CAST(trim(fs[1]) AS BIGINT) IS NULL THEN 'bad_user_id'
         WHEN NOT regexp_matches(trim(fs[2]), '^[+-]?[0-9]+$') OR TRY_CAST(trim(fs[2]) AS BIGINT) IS NULL THEN 'bad_product_id'
         WHEN TRY_CAST(trim(fs[3]) AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(trim(fs[3]) AS DOUBLE)) THEN 'bad_rating'
         ELSE 'valid' END AS kind
  FROM f
),
valid AS (
  SELECT file_name, line_no, CAST(trim(fs[1]) AS BIGINT) AS user_id, CAST(trim(fs[2]) AS BIGINT) AS product_id,
         CAST(trim(fs[3]) AS DOUBLE) AS rating,
         CASE WHEN len(fs) >= 4 AND regexp_matches(trim(fs[4]), '^[+-]?[0-9]+$')
              THEN to_timestamp(CAST(trim(fs[4]) AS BIGINT)) END AS rated_at
  FROM k WHERE kind = 'valid'
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM valid
  ) r WHERE rn = 1
)
"""

MALFORMED_ROWS_SQL = "WITH " + RATING_LINES_CTE + """
SELECT file_name, line_no, line, kind AS reason FROM k WHERE kind NOT IN ('header', 'valid')
"""

RATINGS_INGEST_SQL = "WITH " + RATING_LINES_CTE + """
SELECT user_id, product_id, rating, rated_at, file_name, line_no FROM current
"""

STRICT_INGEST_SQL = "WITH " + RATING_LINES_CTE + """,
files AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind NOT IN ('header', 'valid')) AS broken,
         min(line_no) FILTER (WHERE kind NOT IN ('header', 'valid')) AS first_line_no,
         arg_min(kind, line_no) FILTER (WHERE kind NOT IN ('header', 'valid')) AS reason
  FROM k GROUP BY file_name
),
loaded AS (
  SELECT file_name, count(*) AS loaded FROM (
    SELECT file_name,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM valid JOIN files USING (file_name) WHERE broken / lines <= 0.005
  ) r WHERE rn = 1 GROUP BY file_name
)
SELECT file_name, lines, broken, broken / lines <= 0.005 AS accepted, first_line_no, reason, coalesce(loaded, 0) AS loaded
FROM files LEFT JOIN loaded USING (file_name)
"""

RATINGS_QUALITY_REPORT_SQL = "WITH " + RATING_LINES_CTE + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'empty') AS empty,
       count(*) FILTER (WHERE kind = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE kind = 'bad_user_id') AS bad_user_id,
       count(*) FILTER (WHERE kind = 'bad_product_id') AS bad_product_id,
       count(*) FILTER (WHERE kind = 'bad_rating') AS bad_rating,
       count(*) FILTER (WHERE crlf) AS crlf
FROM k GROUP BY file_name
"""

def catalog_lines_cte(l: str = "l", f: str = "f", k: str = "k") -> str:
    """Catalog lines parsed as CSV with quotes; names the CTEs as given."""
    return r"""
{l} AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM catalog_lines),
{f} AS (
  SELECT *, strpos(t, ',') AS c1,
         CASE WHEN strpos(t, ',') > 0 THEN t[1:strpos(t, ',') - 1] ELSE t END AS id_text,
         substr(t, strpos(t, ',') + 1) AS rest
  FROM {l}
),
{k} AS (
  SELECT *,
    CASE WHEN t = '' THEN 'empty'
         WHEN t = 'productId,product' THEN 'header'
         WHEN regexp_matches(trim(id_text), '^[+-]?[0-9]+$') AND TRY_CAST(trim(id_text) AS BIGINT) IS NOT NULL
              AND c1 > 0 THEN 'product'
         ELSE 'rejected' END AS kind,
    TRY_CAST(trim(id_text) AS BIGINT) AS product_id,
    CASE WHEN c1 = 0 THEN NULL
         WHEN starts_with(rest, '"') THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE split_part(rest, ',', 1) END AS name
  FROM {f}
)
""".format(l=l, f=f, k=k)


CATALOG_LINES_CTE = catalog_lines_cte()

CATALOG_INGEST_SQL = "WITH " + CATALOG_LINES_CTE + """
SELECT product_id, name FROM (
  SELECT product_id, name, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM k WHERE kind = 'product'
) r WHERE rn = 1
"""

CATALOG_QUALITY_REPORT_SQL = "WITH " + CATALOG_LINES_CTE + r""",
rep AS (
  SELECT file_name, count(*) AS repeated_ids FROM (
    SELECT file_name, product_id FROM k WHERE kind = 'product' GROUP BY file_name, product_id HAVING count(*) > 1
  ) x GROUP BY file_name
)
SELECT k.file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'empty') AS empty,
       count(*) FILTER (WHERE kind = 'product') AS products,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected,
       coalesce(max(rep.repeated_ids), 0) AS repeated_ids,
       count(*) FILTER (WHERE kind = 'product' AND regexp_matches(name, '^\s|\s$')) AS padded_names
FROM k LEFT JOIN rep ON rep.file_name = k.file_name
GROUP BY k.file_name
"""

READ_MATRIX_SQL = r"""
SELECT file_name, row_no, CAST(pos AS INTEGER) AS col_no, rating FROM (
  SELECT file_name, row_no, generate_subscripts(vals, 1) AS pos, unnest(vals) AS rating FROM (
    SELECT file_name, row_no,
           list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS vals
    FROM matrix_lines
  ) v
) c WHERE rating <> 0.0
"""


def _lines_split_cte() -> str:
    return RATING_LINES_CTE + """,
c AS (SELECT user_id, product_id, rating FROM current),
labelled AS (
  SELECT user_id, product_id, rating,
         substr(md5(concat(CAST(user_id AS VARCHAR), ':', CAST(product_id AS VARCHAR))), 1, 8) < 'b3333333' AS is_train
  FROM c
),
train AS (SELECT user_id, product_id, rating FROM labelled WHERE is_train),
test AS (SELECT user_id, product_id, rating FROM labelled WHERE NOT is_train)
"""


def _neighbor_sql(tail: str) -> str:
    from raterlink.plans.neighbor_sql import CANDIDATES_CTE, SIMILARITY_CTE

    return "WITH " + _lines_split_cte() + "," + SIMILARITY_CTE + "," + CANDIDATES_CTE + tail


MATRIX_ROUNDTRIP_SQL = "WITH " + RATING_LINES_CTE + """
SELECT user_id, product_id, rating FROM current WHERE rating <> 0.0
"""

def _neighbor_ctes() -> str:
    from raterlink.plans.neighbor_sql import CANDIDATES_CTE, SIMILARITY_CTE

    # the catalog CTE of the candidates block reads products; here names come from catalog lines
    return _lines_split_cte() + "," + SIMILARITY_CTE + "," + CANDIDATES_CTE.split("catalog AS (")[0].rstrip().rstrip(",")


NEIGHBOR_RECOMMEND_JOB_SQL = "WITH " + _neighbor_ctes() + "," + catalog_lines_cte("cl", "cf", "ck") + """,
names AS (
  SELECT product_id, name FROM (
    SELECT product_id, name, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM ck WHERE kind = 'product'
  ) r WHERE rn = 1
)
SELECT t.user_id, t.rank, t.product_id, t.score, names.name
FROM top5 t LEFT JOIN names ON names.product_id = t.product_id
"""

def _sweep_sql() -> str:
    from raterlink.plans.neighbor_sql import NEIGHBORHOOD_SWEEP_SQL

    return NEIGHBORHOOD_SWEEP_SQL.split("ks AS (", 1)[1]


NEIGHBOR_EVALUATION_JOB_SQL = (
    "WITH " + _lines_split_cte() + "," + __import__("raterlink.plans.neighbor_sql", fromlist=["x"]).SIMILARITY_CTE
    + ",\nks AS (" + _sweep_sql()
)
