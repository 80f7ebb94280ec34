"""Reference SQL (DuckDB dialect) for the clustering queries that SQL states directly."""

_POINTS = """
P AS (SELECT specimen_id AS point_id,
             [sepal_length, sepal_width, petal_length, petal_width] AS features
      FROM specimens
      WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
        AND petal_width IS NOT NULL AND species IS NOT NULL)
"""

_SQ = "list_sum(list_transform(list_zip(a.features, b.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"

PAIR_DISTANCES_SQL = f"""
WITH {_POINTS.strip()},
N AS (SELECT point_id, features, lead(point_id) OVER (ORDER BY point_id) AS next_id FROM P)
SELECT a.point_id AS left_id, b.point_id AS right_id, {_SQ} AS sq_dist
FROM N a JOIN P b ON b.point_id = a.next_id
"""

CLOSEST_PAIR_SQL = f"""
WITH {_POINTS.strip()}
SELECT a.point_id AS left_id, b.point_id AS right_id, {_SQ} AS sq_dist
FROM P a JOIN P b ON a.point_id < b.point_id
ORDER BY round({_SQ}, 9), a.point_id, b.point_id
LIMIT 1
"""

MERGE_CLUSTERS_SQL = f"""
WITH {_POINTS.strip()}
SELECT min(point_id) AS cluster_id, count(*) AS size,
       [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid
FROM P GROUP BY features
"""

SPECIES_IDENTIFICATION_JOB_SQL = """
WITH P AS (SELECT specimen_id AS id, trim(species) AS label, sepal_length AS a, sepal_width AS b, petal_length AS c, petal_width AS d
           FROM specimens WHERE sepal_length + sepal_width + petal_length + petal_width IS NOT NULL),
N AS (SELECT p.id, p.label, q.label AS other FROM P p JOIN P q ON q.id <> p.id AND q.label IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY p.id
                                 ORDER BY round((p.a - q.a) ** 2 + (p.b - q.b) ** 2 + (p.c - q.c) ** 2 + (p.d - q.d) ** 2, 9), q.id) <= 10),
V AS (SELECT id, label, other, count(*) AS n FROM N GROUP BY ALL)
SELECT id AS point_id, label, other AS predicted_label, CAST(n AS INTEGER) AS votes
FROM V QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, other) = 1
"""
