"""Reference SQL (DuckDB dialect) for the landed-file readers.

Fields are split on the file's separator and trimmed of spaces, tabs and
carriage returns; integers are an optional sign and digits within 64 bits,
decimals are finite numbers with optional fraction and exponent.
"""


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"


def _f(i: int) -> str:
    return _trim(f"p[{i}]")


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _dec(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"
    )


def _split(file_name: str, sep: str) -> str:
    return (
        f"(SELECT file_name, line_no, line, string_split(line, '{sep}') AS p "
        f"FROM landed_lines WHERE file_name = '{file_name}')"
    )


_IS_HEADER = f"{_f(1)} = 'userId'"
_INTERACTION_OK = f"len(p) >= 2 AND {_int(_f(1))} IS NOT NULL AND {_int(_f(2))} IS NOT NULL"
_USER_OK = f"len(p) >= 2 AND {_int(_f(1))} IS NOT NULL"
_RATING_OK = f"NOT ({_IS_HEADER}) AND len(p) >= 3 AND {_int(_f(1))} IS NOT NULL AND {_int(_f(2))} IS NOT NULL AND {_dec(_f(3))} IS NOT NULL"
_PAIR_OK = f"NOT ({_IS_HEADER}) AND len(p) >= 2 AND {_int(_f(1))} IS NOT NULL AND {_int(_f(2))} IS NOT NULL"
_POINT_OK = f"len(p) >= 5 AND " + " AND ".join(f"{_dec(_f(i))} IS NOT NULL" for i in range(1, 5))

READ_INTERACTIONS_SQL = f"""
SELECT line_no, {_int(_f(1))} AS user_id, {_int(_f(2))} AS movie_id
FROM {_split('ratings.dat', '::')} WHERE {_INTERACTION_OK}
"""

READ_USERS_SQL = f"""
SELECT line_no, {_int(_f(1))} AS user_id, nullif({_f(2)}, '') AS attribute
FROM {_split('users.dat', '::')} WHERE {_USER_OK}
"""

READ_RATINGS_SQL = f"""
SELECT line_no, {_int(_f(1))} AS user_id, {_int(_f(2))} AS movie_id, {_dec(_f(3))} AS rating
FROM {_split('ratings.csv', ',')} WHERE {_RATING_OK}
"""

READ_PAIRS_SQL = f"""
SELECT line_no, {_int(_f(1))} AS user_id, {_int(_f(2))} AS movie_id
FROM {_split('testing.csv', ',')} WHERE {_PAIR_OK}
"""

READ_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS point_id, line_no,
       [{', '.join(_dec(_f(i)) for i in range(1, 5))}] AS features, {_f(5)} AS label
FROM {_split('specimens.data', ',')} WHERE {_POINT_OK}
"""

_JUDGED = f"""
WITH J AS (
  SELECT file_name, line_no, line, 'valid' AS status FROM {_split('ratings.dat', '::')} WHERE {_INTERACTION_OK}
  UNION ALL SELECT file_name, line_no, line, 'valid' FROM {_split('users.dat', '::')} WHERE {_USER_OK}
  UNION ALL SELECT file_name, line_no, line, 'valid' FROM {_split('ratings.csv', ',')} WHERE {_RATING_OK}
  UNION ALL SELECT file_name, line_no, line, 'valid' FROM {_split('testing.csv', ',')} WHERE {_PAIR_OK}
  UNION ALL SELECT file_name, line_no, line, 'valid' FROM {_split('specimens.data', ',')} WHERE {_POINT_OK}
  UNION ALL SELECT file_name, line_no, line, 'header' FROM {_split('ratings.csv', ',')} WHERE {_IS_HEADER}
  UNION ALL SELECT file_name, line_no, line, 'header' FROM {_split('testing.csv', ',')} WHERE {_IS_HEADER}),
ALL_LINES AS (
  SELECT l.file_name, l.line_no, l.line, coalesce(j.status, 'rejected') AS status
  FROM landed_lines l LEFT JOIN J j ON j.file_name = l.file_name AND j.line_no = l.line_no)
"""

QUARANTINE_LANDED_LINES_SQL = _JUDGED + """
SELECT file_name, line_no, line FROM ALL_LINES WHERE status = 'rejected'
"""

LANDED_FILE_INGEST_SQL = _JUDGED + """
SELECT file_name, count(*) AS n_lines,
       CAST(sum(CASE WHEN status = 'header' THEN 1 ELSE 0 END) AS BIGINT) AS n_headers,
       CAST(sum(CASE WHEN status = 'valid' THEN 1 ELSE 0 END) AS BIGINT) AS n_valid,
       CAST(sum(CASE WHEN status = 'rejected' THEN 1 ELSE 0 END) AS BIGINT) AS n_rejected
FROM ALL_LINES GROUP BY file_name
"""
