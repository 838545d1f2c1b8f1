"""Hard negatives for training embedding models: rows of another label that score close below an anchor's positives.

Vectors are scaled to whole numbers, so every score is exact. Rows are dealt into blocks of bounded size. Each task
builds an inverted index over its block and streams all anchors past it; only each anchor's best rows of a block leave
the task, and Spark ranks them over all blocks.

The search within a block is a threshold join. For a threshold t, a row needs no postings for its last dimensions once
their norm times the anchor's norm is below t. Scores add up over the postings; a pair is dropped as soon as its partial
score and the norms of what remains can't reach t. An anchor that has not found enough rows comes again with a lower t.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import save

SLICE = 8  # dimensions that a posting list covers
CELLS = 1 << 21  # pairs of anchor and row that a task scores at once
LARGEST = 2.0 ** 18  # of a scaled component; sums of their products are exact in a double


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _tails(rows: np.ndarray) -> np.ndarray:
    """Norms of each row from the start of every slice on, and 0 after the last."""
    squares = np.add.reduceat(rows ** 2, np.arange(0, rows.shape[1], SLICE), axis=1)
    return np.sqrt(np.pad(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))


def pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs that score at least the anchor's ``least``."""
    if not len(anchors) or not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    a_tails, r_tails = _tails(anchors), _tails(rows)
    # The lowest threshold of all anchors, as a norm that a row's tail must reach to be of use to any of them.
    norm = float(np.min(np.where(least > 0, least / np.maximum(a_tails[:, 0], 1e-9), 0.0))) * (1 - 1e-9)
    indexed = (r_tails[:, :-1] >= norm).sum(axis=1)  # slices with postings
    order = np.argsort(-indexed, kind="stable")
    order = order[indexed[order] > 0]
    kept, indexed = rows[order], indexed[order]
    partial = np.zeros((len(anchors), len(kept)))
    for k in range(int(indexed.max(initial=0))):
        posted = int(np.searchsorted(-indexed, -k))  # rows with more than k slices come first
        part = slice(k * SLICE, (k + 1) * SLICE)
        partial[:, :posted] += anchors[:, part] @ kept[:posted, part].T
    rest = r_tails[order, indexed]
    possible = partial + a_tails[:, indexed] * rest if rest.any() else partial
    a, r = np.nonzero(possible >= least[:, None] - 0.5)
    score = partial[a, r]
    open_ = np.flatnonzero(rest[r] > 0)
    for at in np.array_split(open_, len(open_) // 100_000 + 1):
        score[at] = np.einsum("ij,ij->i", anchors[a[at]], kept[r[at]])
    hit = score >= least[a]
    return a[hit], order[r[hit]], score[hit]


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    sorted_ = group[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_, sorted_)
    return order[rank < k]


class _Block:
    """The rows of one block, and the search for each anchor's best rows in it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.norm = float(np.sqrt((rows ** 2).sum(axis=1)).max(initial=0.0))

    def positives(self, anchors: pd.DataFrame, vectors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
        """The k best other rows of each anchor's own label."""
        for label, at in anchors.groupby("label").indices.items():
            own = np.flatnonzero(self.labels == label)
            ids = self.ids[own]
            bounds = np.full((len(at), 1), np.inf)
            yield from self._search(anchors.iloc[at], vectors[at], self.rows[own], ids, bounds, -bounds, k, True)

    def negatives(self, anchors: pd.DataFrame, vectors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
        """The k best rows of other labels below each positive's upper bound and above its lower one."""
        for label, at in anchors.groupby("label").indices.items():
            other = np.flatnonzero(self.labels != label)
            some = anchors.iloc[at]
            upper, lower = (np.array([np.pad(np.asarray(x, float), (0, most - len(x)), constant_values=fill)
                                      for x in some[c]])
                            for c, fill in (("upper", -np.inf), ("lower", np.inf))
                            for most in [max(map(len, some[c]))])
            yield from self._search(some, vectors[at], self.rows[other], self.ids[other], upper, lower, k, False)

    def _search(self, anchors, vectors, rows, ids, upper, lower, k, skip_self) -> Iterator[pd.DataFrame]:
        own = anchors["id"].to_numpy()
        reach = np.sqrt((vectors ** 2).sum(axis=1)) * self.norm
        floor = np.maximum(lower.min(axis=1), -reach)  # no row scores less
        top = np.minimum(np.where(np.isfinite(upper), upper, -np.inf).max(axis=1), reach)
        top = np.where(np.isposinf(upper).any(axis=1), reach, top)
        low = np.where(np.isfinite(upper), upper, np.inf).min(axis=1)
        least = np.maximum(np.where(np.isfinite(low), 0.85 * low, 0.4 * top), floor)
        step = 0.15 * np.maximum(top, 1.0)
        todo = np.flatnonzero(floor <= top)
        at_once = max(1, CELLS // max(len(rows), 1))
        while len(todo):
            again = []
            for some in np.array_split(todo, -(-len(todo) // at_once)):
                a, r, score = pairs_above(vectors[some], rows, least[some])
                a = some[a]
                if skip_self:
                    other = ids[r] != own[a]
                    a, r, score = a[other], r[other], score[other]
                full = np.ones(len(vectors), bool)
                found = []
                for w in range(upper.shape[1]):
                    fits = np.flatnonzero((score <= upper[a, w]) & (score >= lower[a, w]))
                    count = np.bincount(a[fits], minlength=len(vectors))
                    full &= (count >= k) | (least <= np.maximum(lower[:, w], floor)) | (lower[:, w] > upper[:, w])
                    best = fits[_first(a[fits], score[fits], ids[r[fits]], k)]
                    found.append(pd.DataFrame({"anchor": a[best], "window": w, "found": ids[r[best]],
                                               "score": score[best].astype(np.int64)}))
                found = pd.concat(found)
                found = found[full[found["anchor"]]]
                yield found.assign(anchor=own[found["anchor"]])
                again.append(some[~full[some]])
            todo = np.concatenate(again)
            least[todo] = np.maximum(least[todo] - step[todo], floor[todo])
            step[todo] *= 2


def _streamed(search: str, k: int, width: int):
    """A task: gathers the rows of each block and streams the anchors, which come after them, past its index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, gathered, block = None, [], None
        for batch in batches:
            numbers = batch.column("block").to_numpy()
            for start in np.flatnonzero(np.diff(numbers, prepend=-1)):
                part = batch.slice(start, int(np.searchsorted(numbers, numbers[start], side="right")) - start)
                if numbers[start] != at:
                    at, gathered, block = numbers[start], [], None
                anchors = part.column("upper").is_valid().to_numpy(zero_copy_only=False)
                n_rows = int((~anchors).sum())  # rows come first
                if n_rows:
                    gathered.append(part.slice(0, n_rows))
                if n_rows == len(part) or not gathered:
                    continue
                if block is None:
                    ids, labels, rows = (pa.concat_arrays([p.column(c) for p in gathered]) for c in ("id", "label", "vector"))
                    once = np.unique(ids, return_index=True)[1]  # of repeated ids the first row, by label and vector
                    block = _Block(ids.to_numpy()[once], labels.to_numpy()[once], _matrix(rows, width)[once])
                part = part.slice(n_rows)
                frame = part.select(["id", "label", "upper", "lower"]).to_pandas()
                for found in getattr(block, search)(frame, _matrix(part.column("vector"), width), k):
                    yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return run


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, search: str, k: int) -> DataFrame:
    """(anchor, window, found, score): the k best rows over all blocks for each window of each anchor."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).select(
        "block", "id", "label", "vector", F.lit(None).cast("array<double>").alias("upper"),
        F.lit(None).cast("array<double>").alias("lower"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "vector",
                           "upper", "lower")
    found = dealt.unionByName(asked).repartition(blocks, "block").sortWithinPartitions(
        "block", F.col("upper").isNotNull(), "id", "label", "vector").mapInArrow(
        _streamed(search, k, width), "anchor long, window long, found long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, low_pct: int = 30,
                   high_pct: int = 90, scale: int = 256, block_rows: int = 200_000) -> DataFrame:
    """The best rows of other labels that score ``low_pct`` to ``high_pct`` percent of each positive of an anchor.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). A score is the inner product of
    the vectors with every component x taken as floor(scale * x); higher scores come first, ties by the smaller id. An
    anchor's positives are its ``positives`` best other rows of the same label. For each of them, up to ``negatives``
    rows are returned.

    Rows with a null id, label or vector take no part, nor do vectors with a component that is null, not finite or, once
    scaled, above 2**18 in size. Of rows with one id the first by label and vector counts. Shorter vectors are filled up with
    zeros. An empty table gives no rows, and other columns are ignored.
    """
    x = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double")) * scale <= LARGEST, F.lit(False)))
    rows = vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"), is_anchor.alias("_anchor"))
    size = vectors.filter(F.col(id_col).isNotNull()).agg(F.count(F.lit(1)), F.max(F.size(x))).first()
    blocks = max(math.ceil(size[0] / block_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    width = max(size[1] or 1, 1)
    no_bound = F.array(F.lit(float("nan")))
    anchors = rows.filter("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select(
        "id", "_row.*", no_bound.alias("upper"), no_bound.alias("lower"))
    rows = rows.drop("_anchor")
    near = save(_best(rows, anchors, blocks, width, "positives", positives), "positives")
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "rank", (F.col("score") * high_pct / 100).alias("upper"), (F.col("score") * low_pct / 100).alias("lower"))))
        .alias("_w"))
    asked = anchors.drop("upper", "lower").join(windows, F.col("id") == F.col("anchor")).select(
        "id", "label", "vector", F.col("_w.upper").alias("upper"), F.col("_w.lower").alias("lower"))
    far = _best(rows, asked, blocks, width, "negatives", negatives)
    return far.alias("f").join(near.alias("p"), (F.col("f.anchor") == F.col("p.anchor")) & (
        F.col("f.window") == F.col("p.rank") - 1)).select(
        F.col("f.anchor").alias("anchor_id"), F.col("p.found").alias("positive_id"), F.col("f.rank").alias("rank"),
        F.col("f.found").alias("negative_id"), F.col("p.score").alias("positive_score"),
        F.col("f.score").alias("negative_score"))
