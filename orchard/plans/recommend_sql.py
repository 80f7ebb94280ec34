"""Reference SQL (DuckDB dialect) for the recommender queries.

Each constant states one query's result over views named after the stored
tables (``movie_ratings``, ``rating_queries``, ``viewers``).  They are written
independently of the Spark plans, as brute-force definitions, and the tests
compare both.
"""

# Shared definitions: R (clean ratings), Q (distinct queries), T (training),
# the truth, the training mean and both offset tables.
_BASE = """
R AS (
  SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_events
  FROM (SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at
        FROM movie_ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, movie_id),
Q AS (SELECT DISTINCT user_id, movie_id FROM rating_queries),
T AS (SELECT user_id, movie_id, rating FROM R
      WHERE NOT EXISTS (SELECT 1 FROM Q WHERE Q.user_id = R.user_id AND Q.movie_id = R.movie_id)),
TRUTH AS (SELECT user_id, movie_id, rating FROM R
          WHERE EXISTS (SELECT 1 FROM Q WHERE Q.user_id = R.user_id AND Q.movie_id = R.movie_id)),
MU AS (SELECT count(*) AS n, avg(rating) AS mu FROM T),
BU AS (SELECT user_id, avg(rating - (SELECT mu FROM MU)) AS bias, count(*) AS n FROM T GROUP BY user_id),
BI AS (SELECT movie_id, avg(rating - (SELECT mu FROM MU)) AS bias, count(*) AS n FROM T GROUP BY movie_id)
"""


def _pearson(train: str) -> str:
    """Pearson similarity over co-raters of ``train``, centred by movie mean."""
    return f"""
CM AS (SELECT movie_id, avg(rating) AS m FROM {train} GROUP BY movie_id),
C AS (SELECT t.user_id, t.movie_id, t.rating - CM.m AS c FROM {train} t JOIN CM USING (movie_id)),
P AS (
  SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n,
         sum(a.c) AS sx, sum(b.c) AS sy, sum(a.c * a.c) AS sxx, sum(b.c * b.c) AS syy,
         sum(a.c * b.c) AS sxy, min(a.c) AS xlo, max(a.c) AS xhi, min(b.c) AS ylo, max(b.c) AS yhi
  FROM C a JOIN C b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id),
S AS (
  SELECT movie_id, neighbor_id, n AS n_common,
         round(greatest(-1.0, least(1.0,
           CASE WHEN n >= 2 AND xlo < xhi AND ylo < yhi
                     AND sxx - sx * sx / n > 0 AND syy - sy * sy / n > 0
                THEN (sxy - sx * sy / n) / sqrt((sxx - sx * sx / n) * (syy - sy * sy / n))
                ELSE 0.0 END)), 9) AS similarity
  FROM P)
"""


def _item_cf(train: str, name: str) -> str:
    """Neighbours and clamped item-CF predictions of every Q pair, trained on ``train``."""
    return f"""
{name}_MU AS (SELECT avg(rating) AS mu FROM {train}),
{name}_BU AS (SELECT user_id, avg(rating - (SELECT mu FROM {name}_MU)) AS bias FROM {train} GROUP BY user_id),
{name}_BI AS (SELECT movie_id, avg(rating - (SELECT mu FROM {name}_MU)) AS bias FROM {train} GROUP BY movie_id),
{name}_SD AS (SELECT movie_id, neighbor_id, similarity FROM S WHERE similarity > 0.85
              UNION ALL
              SELECT neighbor_id, movie_id, similarity FROM S WHERE similarity > 0.85),
{name}_NB AS (
  SELECT q.user_id, q.movie_id, t.movie_id AS neighbor_id, sd.similarity,
         row_number() OVER (PARTITION BY q.user_id, q.movie_id
                            ORDER BY sd.similarity DESC, t.movie_id) AS rank
  FROM Q q
  JOIN {train} t ON t.user_id = q.user_id AND t.movie_id <> q.movie_id
  JOIN {name}_SD sd ON sd.movie_id = q.movie_id AND sd.neighbor_id = t.movie_id
  QUALIFY rank <= 10),
{name}_BASE AS (
  SELECT q.user_id, q.movie_id,
         (SELECT mu FROM {name}_MU) + coalesce(bu.bias, 0) + coalesce(bi.bias, 0) AS prediction
  FROM Q q LEFT JOIN {name}_BU bu USING (user_id) LEFT JOIN {name}_BI bi USING (movie_id)),
{name}_W AS (
  SELECT nb.user_id, nb.movie_id,
         sum(nb.similarity * (t.rating - ((SELECT mu FROM {name}_MU)
                                          + coalesce(bu.bias, 0) + coalesce(bj.bias, 0)))) AS num,
         sum(nb.similarity) AS den, count(*) AS nn
  FROM {name}_NB nb
  JOIN {train} t ON t.user_id = nb.user_id AND t.movie_id = nb.neighbor_id
  LEFT JOIN {name}_BU bu ON bu.user_id = nb.user_id
  LEFT JOIN {name}_BI bj ON bj.movie_id = nb.neighbor_id
  GROUP BY nb.user_id, nb.movie_id),
{name} AS (
  SELECT user_id, movie_id,
         CASE WHEN p > 5 THEN 5.0 WHEN p < 0 THEN 0.0 ELSE p END AS prediction, n_neighbors
  FROM (SELECT b.user_id, b.movie_id, b.prediction + coalesce(w.num / w.den, 0) AS p,
               CAST(coalesce(w.nn, 0) AS INTEGER) AS n_neighbors
        FROM {name}_BASE b LEFT JOIN {name}_W w USING (user_id, movie_id)))
"""


_ERRORS = """
ERR AS (SELECT t.user_id, t.movie_id, t.rating, c.prediction, t.rating - c.prediction AS error
        FROM TRUTH t JOIN CF c USING (user_id, movie_id))
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


CLEAN_RATINGS_SQL = _with(_BASE) + "SELECT user_id, movie_id, rating, n_events FROM R"

HOLDOUT_TRAIN_SQL = _with(_BASE) + "SELECT user_id, movie_id, rating FROM T"

HOLDOUT_TRUTH_SQL = _with(_BASE) + "SELECT user_id, movie_id, rating FROM TRUTH"

DISTINCT_IDS_SQL = """
SELECT DISTINCT 'rated_movie' AS kind, movie_id AS id FROM movie_ratings WHERE rating IS NOT NULL
UNION
SELECT DISTINCT 'rating_user', user_id FROM movie_ratings WHERE rating IS NOT NULL
UNION
SELECT DISTINCT 'queried_movie', movie_id FROM rating_queries
"""

GLOBAL_MEAN_SQL = _with(_BASE) + "SELECT n, mu FROM MU"

USER_BIAS_SQL = _with(_BASE) + "SELECT user_id, bias, n FROM BU"

ITEM_BIAS_SQL = _with(_BASE) + "SELECT movie_id, bias, n FROM BI"

ITEM_VECTORS_SQL = _with(_BASE) + """
SELECT movie_id, map(list(user_id ORDER BY user_id), list(rating ORDER BY user_id)) AS ratings
FROM T GROUP BY movie_id
"""

USER_HISTORIES_SQL = _with(_BASE) + """
SELECT user_id, list(DISTINCT movie_id ORDER BY movie_id) AS movies FROM T GROUP BY user_id
"""

CENTER_RATINGS_SQL = _with(_BASE) + """
SELECT user_id, movie_id, rating, rating - avg(rating) OVER (PARTITION BY movie_id) AS centered FROM T
"""

COSINE_SIMILARITY_SQL = _with(_BASE) + """
SELECT movie_id, neighbor_id, n_common,
       greatest(-1.0, least(1.0, CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END)) AS similarity
FROM (SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
             sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy
      FROM T a JOIN T b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY a.movie_id, b.movie_id)
"""

ITEM_SIMILARITY_SQL = _with(_BASE, _pearson("T")) + "SELECT movie_id, neighbor_id, n_common, similarity FROM S"

SIMILAR_MOVIES_TOP_K_SQL = _with(_BASE, _pearson("T")) + """
SELECT movie_id, neighbor_id, similarity, n_common, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbor_id) AS rank
  FROM (SELECT movie_id, neighbor_id, similarity, n_common FROM S WHERE similarity > 0.85
        UNION ALL
        SELECT neighbor_id, movie_id, similarity, n_common FROM S WHERE similarity > 0.85))
WHERE rank <= 10
"""

ITEM_NEIGHBORS_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT user_id, movie_id, neighbor_id, similarity, CAST(rank AS INTEGER) AS rank FROM CF_NB
"""

PREDICT_BASELINE_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT user_id, movie_id, prediction FROM CF_BASE
"""

CLAMP_PREDICTIONS_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT user_id, movie_id,
       CASE WHEN prediction > 5 THEN 5.0 WHEN prediction < 0 THEN 0.0 ELSE prediction END AS prediction
FROM CF_BASE
"""

PREDICT_ITEM_CF_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT user_id, movie_id, prediction, n_neighbors FROM CF
"""

ITEM_CF_PREDICTION_JOB_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT user_id, movie_id, prediction FROM CF
"""

PREDICTION_ERRORS_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF"), _ERRORS) + """
SELECT user_id, movie_id, rating, prediction, error FROM ERR
"""

ERROR_HISTOGRAM_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF"), _ERRORS) + """
SELECT b.bucket, b.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4'))
     AS b(bucket, label)
LEFT JOIN (SELECT CAST(least(floor(round(abs(error), 9)), 4) AS INTEGER) AS bucket, count(*) AS n
           FROM ERR GROUP BY 1) c USING (bucket)
"""

ERROR_METRICS_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF"), _ERRORS) + """
SELECT count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse FROM ERR
"""

WRITE_PREDICTIONS_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
SELECT 0 AS line_no, 'UserID,MovieID,Pred_rating' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY user_id, movie_id) AS line_no,
       printf('%d,%d,%.6f', user_id, movie_id, round(prediction, 6)) AS line
FROM CF
"""

RECOMMENDER_COMPARISON_JOB_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
, SCORED AS (
  SELECT t.rating, b.prediction AS base, c.prediction AS cf
  FROM TRUTH t JOIN CF_BASE b USING (user_id, movie_id) JOIN CF c USING (user_id, movie_id)),
E AS (
  SELECT 'mean' AS model, rating - (SELECT mu FROM MU) AS error FROM SCORED
  UNION ALL SELECT 'baseline', rating - base FROM SCORED
  UNION ALL SELECT 'item_cf', rating - cf FROM SCORED)
SELECT m.model, CAST(coalesce(e.n, 0) AS BIGINT) AS n, e.mse, e.rmse
FROM (VALUES ('mean'), ('baseline'), ('item_cf')) AS m(model)
LEFT JOIN (SELECT model, count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
           FROM E GROUP BY model) e USING (model)
"""

SEGMENT_ERROR_REPORT_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF"), _ERRORS) + """
SELECT v.gender, count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM ERR LEFT JOIN viewers v USING (user_id)
GROUP BY v.gender
"""

COLD_START_COVERAGE_SQL = _with(_BASE) + """
, TAGGED AS (
  SELECT CASE WHEN us AND ms THEN 'both_seen' WHEN ms THEN 'unseen_user'
              WHEN us THEN 'unseen_movie' ELSE 'both_unseen' END AS coverage,
         has_truth
  FROM (SELECT q.user_id IN (SELECT user_id FROM T) AS us,
               q.movie_id IN (SELECT movie_id FROM T) AS ms,
               EXISTS (SELECT 1 FROM TRUTH t WHERE t.user_id = q.user_id AND t.movie_id = q.movie_id)
                 AS has_truth
        FROM Q q))
SELECT c.coverage, CAST(count(t.coverage) AS BIGINT) AS n_pairs,
       CAST(coalesce(sum(CASE WHEN t.has_truth THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_with_truth
FROM (VALUES ('both_seen'), ('unseen_user'), ('unseen_movie'), ('both_unseen')) AS c(coverage)
LEFT JOIN TAGGED t USING (coverage)
GROUP BY c.coverage
"""

ITEM_CF_IN_SAMPLE_SCORES_SQL = _with(_BASE, _pearson("R"), _item_cf("R", "CF")) + """
SELECT count(*) AS n, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM (SELECT t.rating - c.prediction AS error FROM TRUTH t JOIN CF c USING (user_id, movie_id))
"""

ITEM_CF_NEIGHBOR_COVERAGE_SQL = _with(_BASE, _pearson("T"), _item_cf("T", "CF")) + """
, H AS (SELECT user_id, count(*) AS h FROM T GROUP BY user_id)
SELECT CASE WHEN H.h IS NULL THEN 0 ELSE CAST(ceil(log2(H.h)) AS INTEGER) + 1 END AS history_bucket,
       count(*) AS n_pairs,
       CAST(sum(CASE WHEN CF.n_neighbors > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_with_neighbors,
       sum(CASE WHEN CF.n_neighbors > 0 THEN 1 ELSE 0 END) / count(*) AS share
FROM CF LEFT JOIN H USING (user_id)
GROUP BY 1
"""
