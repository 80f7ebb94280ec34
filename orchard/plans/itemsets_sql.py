"""Reference SQL (DuckDB dialect) for the itemset queries.

Frequent itemsets are enumerated by brute force with a recursive CTE: each
set grows by a larger frequent item and carries the list of baskets that
contain it, so support is the length of that list.  Supports follow the same
rule as the query functions: 2% of the baskets, at least 2.
"""


def _enumerate(baskets: str, support: str) -> str:
    """All frequent itemsets of a basket table ``(basket_id, item)``."""
    return f"""
NB AS (SELECT count(DISTINCT basket_id) AS n FROM {baskets}),
SUP AS (SELECT CAST({support} AS BIGINT) AS s FROM NB),
F1 AS (SELECT item, list(basket_id) AS bs FROM {baskets} GROUP BY item
       HAVING count(*) >= (SELECT s FROM SUP)),
L AS (
  SELECT [item] AS itemset, item AS last, bs FROM F1
  UNION ALL
  SELECT list_append(L.itemset, F1.item), F1.item, list_intersect(L.bs, F1.bs)
  FROM L JOIN F1 ON F1.item > L.last
  WHERE len(list_intersect(L.bs, F1.bs)) >= (SELECT s FROM SUP)),
FI AS (SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, CAST(len(bs) AS BIGINT) AS support FROM L)
"""


_VIEWER_BASKETS = "VB AS (SELECT DISTINCT user_id AS basket_id, movie_id AS item FROM movie_ratings)"
_DEFAULT_SUPPORT = "greatest(2, ceil(0.02 * n))"


def _recursive(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(p.strip() for p in parts) + "\n"


SEGMENT_INTERACTIONS_SQL = """
SELECT p.user_id, p.movie_id, v.gender
FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings) p
JOIN viewers v ON v.user_id = p.user_id
WHERE v.gender = 'M'
"""

BASKETS_BY_USER_SQL = """
SELECT user_id AS basket_id, list(DISTINCT movie_id ORDER BY movie_id) AS items
FROM movie_ratings GROUP BY user_id
"""

BASKETS_BY_ITEM_SQL = """
SELECT movie_id AS basket_id, list(DISTINCT user_id ORDER BY user_id) AS items
FROM movie_ratings GROUP BY movie_id
"""

FREQUENT_ITEMS_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + """
SELECT itemset[1] AS item, support FROM FI WHERE size = 1
"""

FREQUENT_ITEMSETS_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + """
SELECT itemset, size, support FROM FI
"""

SON_ITEMSETS_SQL = FREQUENT_ITEMSETS_SQL

FREQUENT_ITEMSETS_MAX_SIZE_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + """
SELECT itemset, size, support FROM FI WHERE size <= 3
"""

# Size-3 candidates: distinct unions of two frequent pairs that have three items.
_CANDIDATES = """
, F2 AS (SELECT itemset FROM FI WHERE size = 2),
CAND AS (
  SELECT DISTINCT list_sort(list_distinct(list_concat(a.itemset, b.itemset))) AS itemset
  FROM F2 a JOIN F2 b ON a.itemset < b.itemset
  WHERE len(list_distinct(list_concat(a.itemset, b.itemset))) = 3)
"""

EXTEND_ITEMSETS_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + _CANDIDATES + """
SELECT itemset FROM CAND
"""

ITEMSET_SUPPORT_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + _CANDIDATES + """
, BK AS (SELECT basket_id, list(item) AS items FROM VB GROUP BY basket_id)
SELECT c.itemset, count(*) AS support
FROM CAND c JOIN BK b ON list_has_all(b.items, c.itemset)
GROUP BY c.itemset
"""

_BY_SIZE = """
SELECT size, count(*) AS n_itemsets,
       string_agg('(' || array_to_string(itemset, ',') || ')', ',' ORDER BY itemset) AS line
FROM FI GROUP BY size
"""

ITEMSETS_BY_SIZE_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + _BY_SIZE

WRITE_ITEMSETS_SQL = _recursive(_VIEWER_BASKETS, _enumerate("VB", _DEFAULT_SUPPORT)) + f"""
SELECT CAST(row_number() OVER (ORDER BY size) - 1 AS BIGINT) AS line_no, line
FROM ({_BY_SIZE})
"""

_CASE1_BASKETS = """
CB AS (SELECT DISTINCT p.user_id AS basket_id, p.movie_id AS item
       FROM movie_ratings p JOIN viewers v ON v.user_id = p.user_id WHERE v.gender = 'M')
"""

_CASE2_BASKETS = """
CB AS (SELECT DISTINCT p.movie_id AS basket_id, p.user_id AS item
       FROM movie_ratings p JOIN viewers v ON v.user_id = p.user_id WHERE v.gender = 'F')
"""

VIEWER_BASKET_ITEMSETS_JOB_SQL = _recursive(_CASE1_BASKETS, _enumerate("CB", _DEFAULT_SUPPORT)) + _BY_SIZE

MOVIE_BASKET_ITEMSETS_JOB_SQL = _recursive(_CASE2_BASKETS, _enumerate("CB", _DEFAULT_SUPPORT)) + _BY_SIZE

ITEMSET_COUNTS_BY_SUPPORT_SQL = _recursive(
    _CASE1_BASKETS, _enumerate("CB", "greatest(2, ceil(0.02 * n))")
) + """
, T AS (SELECT DISTINCT CAST(greatest(2, ceil(f * n)) AS BIGINT) AS t
        FROM NB, (VALUES (0.02), (0.03), (0.05)) AS x(f))
SELECT T.t AS support_threshold, FI.size, count(*) AS n_itemsets
FROM T JOIN FI ON FI.support >= T.t
GROUP BY T.t, FI.size
"""

CO_RATED_MOVIES_SQL = """
WITH P AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings),
M AS (SELECT user_id FROM P WHERE movie_id = 1)
SELECT p.movie_id, count(*) AS n_viewers, count(*) / (SELECT count(*) FROM M) AS share
FROM P p JOIN M USING (user_id)
WHERE p.movie_id <> 1
GROUP BY p.movie_id
"""

# Per-gender mining needs one recursion per segment; the support is 2% of all viewer baskets.
ITEMSETS_PER_GENDER_SQL = """
WITH RECURSIVE
GB AS (SELECT DISTINCT v.gender, p.user_id AS basket_id, p.movie_id AS item
       FROM movie_ratings p JOIN viewers v ON v.user_id = p.user_id WHERE v.gender IS NOT NULL),
SUP AS (SELECT CAST(greatest(2, ceil(0.02 * count(DISTINCT user_id))) AS BIGINT) AS s FROM movie_ratings),
F1 AS (SELECT gender, item, list(basket_id) AS bs FROM GB GROUP BY gender, item
       HAVING count(*) >= (SELECT s FROM SUP)),
L AS (
  SELECT gender, [item] AS itemset, item AS last, bs FROM F1
  UNION ALL
  SELECT L.gender, list_append(L.itemset, F1.item), F1.item, list_intersect(L.bs, F1.bs)
  FROM L JOIN F1 ON F1.gender = L.gender AND F1.item > L.last
  WHERE len(list_intersect(L.bs, F1.bs)) >= (SELECT s FROM SUP))
SELECT gender, itemset, CAST(len(itemset) AS INTEGER) AS size, CAST(len(bs) AS BIGINT) AS support FROM L
"""
