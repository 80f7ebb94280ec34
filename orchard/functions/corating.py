"""Similarities of two blocks of movies, summed from the ratings of the viewers they share.

Viewers are packed first: what many of them rated in two blocks becomes one row of bytes for
that block pair.  Packed rows come sorted by block pair.  Each pair starts with the movies of
its two blocks, followed by the ratings of the viewers who rated in both.  Sums are kept for
every movie pair of the two blocks at once, so memory depends on the size of a block and
not on the number of viewers.  After the ratings may come questions: movies that viewers ask
about, with the movies that they rated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# What a row holds: the movies of both blocks, viewers' ratings, or questions about movies of the left or the right block.
MOVIES, RATINGS, ASKED_LEFT, ASKED_RIGHT = range(4)
DIGITS = 9
_SLICE = 500_000
# A viewer who rated more than one in so many of a block pair's movie pairs is added by matrix products.
_DENSE = 500
# Ratings that are packed together, and the columns of a packed row.  A block has at most as many movies as a cell number can tell apart.
_PACKED = 100_000
_CELL = np.uint16
PACKED = "_a bigint, _b bigint, _kind int, users binary, scale binary, left_sizes binary, left binary, x binary, right_sizes binary, right binary, y binary"


def _pairs(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(left, right)`` of all pairs, where left item ``i`` meets ``count[i]`` right items from ``first[i]`` on."""
    left = np.repeat(np.arange(len(count)), count)
    return left, np.arange(len(left)) + np.repeat(first - (np.cumsum(count) - count), count)


def _slices(first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of :func:`_pairs`, a limited number at a time; those of one left item stay together."""
    ends = np.cumsum(count)
    start = 0
    while start < len(count):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _SLICE, "right")))
        left, right = _pairs(first[start:stop], count[start:stop])
        yield left + start, right
        start = stop


def _packed(user: np.ndarray, asked: np.ndarray, block: np.ndarray, cell: np.ndarray, rating: np.ndarray) -> pa.RecordBatch:
    """Whole viewers' rows, one packed row for each block pair and kind.  What is asked about is always on the left."""
    scale, code = np.unique(rating, return_inverse=True)
    code, cell = code.astype(np.min_scalar_type(len(scale) - 1)), cell.astype(_CELL)
    differ = lambda *keys: np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
    # A part is what one viewer rated, or asks about, in one block.
    start = differ(user, asked, block)
    size = np.diff(start, append=len(user))
    user, asked, block = user[start], asked[start], block[start]
    viewer = differ(user)
    parts = np.diff(viewer, append=len(user))
    rated = np.repeat(viewer + np.add.reduceat(~asked, viewer, dtype=np.int64), parts)
    first = np.where(asked, np.repeat(viewer, parts), np.arange(len(user)))
    i, j = _pairs(first, rated - first)
    useful = asked[i] | (i != j) | (size[i] > 1)
    i, j = i[useful], j[useful]
    kind = np.where(asked[i], np.where(block[i] <= block[j], ASKED_LEFT, ASKED_RIGHT), RATINGS)
    a, b = np.minimum(block[i], block[j]), np.maximum(block[i], block[j])
    order = np.lexsort((kind, b, a))
    i, j, kind, a, b = (v[order] for v in (i, j, kind, a, b))
    runs = differ(a, b, kind) if len(i) else np.zeros(0, int)
    cuts = [*runs, len(i)]

    def cut(values: np.ndarray, at: list) -> list[bytes]:
        return [values[x:y].tobytes() for x, y in zip(at, at[1:])]

    def side(part: np.ndarray) -> list[list[bytes]]:
        at = _pairs(start[part], size[part])[1]
        ends = np.concatenate([[0], np.cumsum(size[part])])[cuts]
        return [cut(size[part].astype(np.int32), cuts), cut(cell[at], ends), cut(code[at], ends)]

    # Sums need no viewers' names, only answers do.
    users = [b"" if k == RATINGS else ids for k, ids in zip(kind[runs], cut(user[i], cuts))]
    columns = [a[runs], b[runs], kind[runs].astype(np.int32), users, [scale.tobytes()] * len(runs), *side(i), *side(j)]
    names = [c.split()[0] for c in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, pa.binary()) if isinstance(v, list) else pa.array(v) for v in columns], names)


def pack_viewers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows ``user_id, asked, block, cell, rating``, sorted by all but the last, for the block pairs of every viewer."""
    held = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = rows if held is None else [np.concatenate(c) for c in zip(held, rows)]
        whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) >= _PACKED else 0
        if whole:
            yield _packed(*(c[:whole] for c in held))
            held = [c[whole:] for c in held]
    if held is not None and len(held[0]):
        yield _packed(*held)


def pack_movies(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's movies and their shifts, each in the place of its cell; a cell without a movie holds 0."""
    cells = rows["_cell"].to_numpy()
    ids, shifts = np.zeros(cells.max() + 1, np.int64), np.zeros(cells.max() + 1)
    ids[cells], shifts[cells] = rows["movie_id"], rows["_shift"]
    return pd.DataFrame({"_block": rows["_block"].iloc[:1], "ids": [ids.tobytes()], "shifts": [shifts.tobytes()]})


def _side(rows: list[dict], name: str) -> tuple[np.ndarray, np.ndarray]:
    """The cells on one side of packed rows, and how many of them each viewer has."""
    cells, sizes = (b"".join(r[c] for r in rows) for c in (name, f"{name}_sizes"))
    return np.frombuffer(cells, _CELL).astype(np.int64), np.frombuffer(sizes, np.int32).astype(np.int64)


class BlockSums:
    """Sums over the common viewers of every pair of a left and a right movie.

    A block paired with itself holds each pair once, the movie that comes first in the block on the left.
    """

    def __init__(self, row: dict):
        self.same = row["_a"] == row["_b"]
        self.left, self.right = (np.frombuffer(row[c], np.int64) for c in ("left", "right"))
        self.left_shift, self.right_shift = (np.frombuffer(row[c]) for c in ("x", "y"))
        self.codes: dict[float, int] = {}
        cells = len(self.left) * len(self.right)
        self.n, self.sx, self.sxx, self.cx, self.cxx, self.sy, self.syy, self.cy, self.cyy, self.sxy = (np.zeros(cells) for _ in range(10))

    def _moments(self, rows: list[dict], name: str, shift: np.ndarray) -> list[np.ndarray]:
        """Per rating: one, the shifted rating and its square, and a whole number for its value and that number's square.

        Sums of whole numbers are exact, so they tell whether all ratings are equal.
        """
        ratings, codes = [], []
        for row in rows:
            scale = np.frombuffer(row["scale"])
            at = np.frombuffer(row[name], np.min_scalar_type(len(scale) - 1))
            ratings.append(scale[at])
            codes.append(np.array([self.codes.setdefault(v, len(self.codes)) for v in scale.tolist()], float)[at])
        x, code = np.concatenate(ratings) - shift, np.concatenate(codes)
        return [np.ones(len(x)), x, x * x, code, code * code]

    def add(self, rows: list[dict]) -> None:
        """Add viewers' ratings: as matrix products for those who rated a good part of both blocks, else pair by pair."""
        (a, n_a), (b, n_b) = _side(rows, "left"), _side(rows, "right")
        x, y = self._moments(rows, "x", self.left_shift[a]), self._moments(rows, "y", self.right_shift[b])
        many = n_a * n_b * _DENSE > len(self.n)
        of_a, of_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
        step = max(1, _SLICE * 2 // (len(self.left) + len(self.right)))
        place = np.cumsum(many) - 1
        for start in range(0, int(many.sum()), step):
            chosen = many & (place >= start) & (place < start + step)
            size = int(chosen.sum())
            left, right = chosen[of_a], chosen[of_b]
            self._add_product(
                self._matrices(place[of_a[left]] - start, a[left], [v[left] for v in x], size, len(self.left)),
                self._matrices(place[of_b[right]] - start, b[right], [v[right] for v in y], size, len(self.right)),
            )
        ends = np.repeat(np.cumsum(n_b), n_a)
        first = np.arange(len(a)) + 1 if self.same else ends - np.repeat(n_b, n_a)
        for i, j in _slices(first, np.where(many[of_a], 0, ends - first)):
            self._add_pairs(a[i] * len(self.right) + b[j], [v[i] for v in x], [v[j] for v in y])

    @staticmethod
    def _matrices(viewer: np.ndarray, cell: np.ndarray, moments: list[np.ndarray], viewers: int, cells: int) -> list[np.ndarray]:
        at = viewer * cells + cell
        return [np.bincount(at, v, viewers * cells).reshape(viewers, cells) for v in moments]

    def _add_product(self, x: list[np.ndarray], y: list[np.ndarray]) -> None:
        for total, left in zip((self.n, self.sx, self.sxx, self.cx, self.cxx), x):
            total += (left.T @ y[0]).ravel()
        for total, right in zip((self.sy, self.syy, self.cy, self.cyy), y[1:]):
            total += (x[0].T @ right).ravel()
        self.sxy += (x[1].T @ y[1]).ravel()

    def _add_pairs(self, at: np.ndarray, x: list[np.ndarray], y: list[np.ndarray]) -> None:
        totals = (self.n, self.sx, self.sxx, self.cx, self.cxx, self.sy, self.syy, self.cy, self.cyy, self.sxy)
        for total, value in zip(totals, (*x, *y[1:], x[1] * y[1])):
            if len(at) * 4 > len(total):
                total += np.bincount(at, value, len(total))
            else:
                np.add.at(total, at, value)

    def pairs(self, measure: Callable[[BlockSums, np.ndarray], np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
        """All movie pairs with a common viewer, the smaller id first."""
        met = np.flatnonzero(self.n)
        if self.same:
            met = met[met // len(self.right) < met % len(self.right)]
        for start in range(0, len(met), _SLICE):
            at = met[start:start + _SLICE]
            i, j = self.left[at // len(self.right)], self.right[at % len(self.right)]
            yield {"movie_id": np.minimum(i, j), "neighbor_id": np.maximum(i, j), "n_common": self.n[at].astype(np.int64), "similarity": measure(self, at)}

    def answers(self, rows: list[dict], on_left: bool, threshold: float, k: int) -> Iterator[dict[str, np.ndarray]]:
        """For every movie asked about, the ``k`` most similar movies rated by the same viewer whose similarity exceeds ``threshold``."""
        (a, n_a), (b, n_b) = _side(rows, "left"), _side(rows, "right")
        users = np.repeat(np.frombuffer(b"".join(r["users"] for r in rows), np.int64), n_a)
        asked_ids, rated_ids = (self.left, self.right) if on_left else (self.right, self.left)
        count = np.repeat(n_b, n_a)
        for i, j in _slices(np.repeat(np.cumsum(n_b), n_a) - count, count):
            asked, rated = a[i], b[j]
            low, high = (np.minimum(asked, rated), np.maximum(asked, rated)) if self.same else (asked, rated) if on_left else (rated, asked)
            similarity = pearson(self, low * len(self.right) + high)
            near = np.flatnonzero((similarity > threshold) & (asked_ids[asked] != rated_ids[rated]))
            near = near[np.lexsort((rated_ids[rated[near]], -similarity[near], i[near]))]
            question = i[near]
            near = near[np.arange(len(near)) - np.searchsorted(question, question) < k]
            yield {"user_id": users[i[near]], "movie_id": asked_ids[asked[near]], "neighbor_id": rated_ids[rated[near]], "similarity": similarity[near]}


def _varies(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Whether ``n`` whole numbers with this sum and sum of squares differ."""
    mean = np.floor(total / n)
    return (mean * n != total) | (mean * mean * n != squares)


def pearson(s: BlockSums, at: np.ndarray) -> np.ndarray:
    """Correlation over the common viewers; 0 for fewer than two or if either movie's ratings are all equal."""
    n = np.maximum(s.n[at], 1)
    sx, sy = s.sx[at], s.sy[at]
    vx, vy = s.sxx[at] - sx * sx / n, s.syy[at] - sy * sy / n
    defined = _varies(n, s.cx[at], s.cxx[at]) & _varies(n, s.cy[at], s.cyy[at]) & (vx > 0) & (vy > 0)
    norm = np.sqrt(np.where(defined, vx * vy, 1.0))
    rounded = np.round(np.clip(np.where(defined, (s.sxy[at] - sx * sy / n) / norm, 0.0), -1.0, 1.0), DIGITS)
    return rounded + 0.0  # A negative zero becomes 0.


def cosine(s: BlockSums, at: np.ndarray) -> np.ndarray:
    """Cosine of the ratings of the common viewers; 0 if either norm is 0."""
    norm = np.sqrt(s.sxx[at] * s.syy[at])
    return np.clip(np.where(norm > 0, s.sxy[at] / np.where(norm > 0, norm, 1.0), 0.0), -1.0, 1.0)


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Packed rows of one block pair and kind, a limited number of ratings at a time."""
    held, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            if held and (size > _SLICE or any(row[c] != held[0][c] for c in ("_a", "_b", "_kind"))):
                yield held[0]["_kind"], held
                held, size = [], 0
            held.append(row)
            size += (len(row["left"]) + len(row["right"])) // 2
    if held:
        yield held[0]["_kind"], held


def pair_similarities(measure: Callable[[BlockSums, np.ndarray], np.ndarray]):
    """A function over sorted rows that returns every movie pair's similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for kind, rows in _runs(batches):
            if kind == RATINGS:
                sums.add(rows)
                continue
            if sums is not None:
                yield from map(pa.RecordBatch.from_pydict, sums.pairs(measure))
            sums = BlockSums(rows[0])
        if sums is not None:
            yield from map(pa.RecordBatch.from_pydict, sums.pairs(measure))

    return run


def near_rated_movies(threshold: float, k: int):
    """A function over sorted rows that answers the questions among them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for kind, rows in _runs(batches):
            if kind == MOVIES:
                sums = BlockSums(rows[0])
            elif kind == RATINGS:
                sums.add(rows)
            else:
                yield from map(pa.RecordBatch.from_pydict, sums.answers(rows, kind == ASKED_LEFT, threshold, k))

    return run
