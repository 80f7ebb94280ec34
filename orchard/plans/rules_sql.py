"""Reference SQL (DuckDB dialect) for association rules, viewing orders and the recommendations from them.

Supports are 2% of the baskets, at least 2, and the least confidence is 0.3.
"""

from orchard.plans.itemsets_sql import FREQUENT_ITEMSETS_SQL

_RULES = f"""
FI AS ({FREQUENT_ITEMSETS_SQL}),
N AS (SELECT count(DISTINCT user_id) AS n FROM movie_ratings),
S AS (SELECT list_filter(itemset, lambda x: x <> b) AS antecedent, b AS consequent, support
      FROM (SELECT itemset, support, unnest(itemset) AS b FROM FI WHERE size > 1)),
R AS (SELECT S.antecedent, S.consequent, S.support, S.support / a.support AS confidence,
             S.support / a.support / (c.support / (SELECT n FROM N)) AS lift
      FROM S JOIN FI a ON a.itemset = S.antecedent JOIN FI c ON c.itemset = [S.consequent]
      WHERE round(S.support / a.support, 9) >= 0.3)
"""

MOVIE_ASSOCIATION_RULES_SQL = f"WITH {_RULES} SELECT * FROM R"

BASKET_RECOMMENDATION_JOB_SQL = f"""
WITH {_RULES},
B AS (SELECT user_id, list(DISTINCT movie_id) AS items FROM movie_ratings GROUP BY user_id),
M AS (SELECT B.user_id, R.consequent AS movie_id, max(round(R.confidence, 9)) AS score
      FROM B JOIN R ON list_has_all(B.items, R.antecedent) AND NOT list_contains(B.items, R.consequent)
      GROUP BY B.user_id, R.consequent)
SELECT user_id, movie_id, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM M)
WHERE rank <= 10
"""

# Sequences grow by one movie at a time, with the viewers who follow them and the time each reached the last one.
MOVIE_SEQUENCES_JOB_SQL = """
WITH RECURSIVE
A AS (SELECT user_id, movie_id, min(rated_at) AS t FROM movie_ratings WHERE rated_at IS NOT NULL GROUP BY user_id, movie_id),
S AS (SELECT greatest(2, ceil(0.02 * count(DISTINCT user_id))) AS s FROM movie_ratings),
F1 AS (SELECT A.* FROM A SEMI JOIN (SELECT movie_id FROM A GROUP BY movie_id HAVING count(*) >= (SELECT s FROM S)) USING (movie_id)),
L AS (
  SELECT [movie_id] AS sequence, list(user_id) AS users, list(t) AS ts, CAST(NULL AS BIGINT) AS earlier FROM F1 GROUP BY movie_id
  UNION ALL
  SELECT list_append(sequence, movie_id), list(user_id), list(t), n FROM (
    SELECT g.sequence, g.n, F1.movie_id, F1.user_id, F1.t
    FROM (SELECT sequence, len(users) AS n, unnest(users) AS user_id, unnest(ts) AS reached FROM L) g
    JOIN F1 ON F1.user_id = g.user_id AND F1.t > g.reached)
  GROUP BY sequence, n, movie_id HAVING count(*) >= (SELECT s FROM S))
SELECT sequence, CAST(len(users) AS BIGINT) AS support, len(users) / earlier AS confidence FROM L WHERE len(sequence) > 1
"""

NEW_VIEWER_RECOMMENDATIONS_JOB_SQL = """
WITH R AS (SELECT user_id, movie_id, avg(rating) AS rating FROM (SELECT DISTINCT * FROM movie_ratings WHERE rating IS NOT NULL) GROUP BY user_id, movie_id),
V AS (SELECT user_id, upper(trim(gender)) AS gender, age FROM viewers),
N AS (SELECT user_id FROM viewers UNION SELECT user_id FROM rating_queries EXCEPT SELECT user_id FROM R),
G AS (SELECT DISTINCT V.gender, V.age FROM N LEFT JOIN V USING (user_id)),
P AS (SELECT G.gender, G.age, K.movie_id, count(*) AS n_likes
      FROM G JOIN (SELECT R.movie_id, V.* FROM R LEFT JOIN V USING (user_id) WHERE R.rating >= 4) K
      ON G.gender IS NULL OR G.age IS NULL OR (K.gender = G.gender AND abs(K.age - G.age) <= 5)
      GROUP BY G.gender, G.age, K.movie_id),
T AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender, age ORDER BY n_likes DESC, movie_id) AS INTEGER) AS rank FROM P)
SELECT N.user_id, T.movie_id, T.n_likes, T.rank
FROM N LEFT JOIN V USING (user_id) JOIN T ON T.gender IS NOT DISTINCT FROM V.gender AND T.age IS NOT DISTINCT FROM V.age
WHERE T.rank <= 10
"""
