"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints are 64 bits; two documents are linked when theirs differ in at most ``max_bits`` bits. Equal fingerprints
are merged first. To find the links of the rest:

* The 64 bits are cut into ``max_bits + 1`` blocks. Two linked fingerprints agree in at least one whole block, so
  dealing every fingerprint out once per block, by the block's value, brings each linked pair together in some task.
  Where very many fingerprints share a block, that group is dealt out again by the blocks of the remaining bits; as
  fingerprints are distinct, a group that agrees in all but n bits holds at most 2**n.
* Each task sorts its fingerprints by Gray rank, which puts similar ones side by side, and builds a tree over them. A
  node keeps the bits that all its members share. Two nodes are compared by those bits alone: once more than
  ``max_bits`` of them differ, no pair below can be linked and both groups are skipped together.

A task returns one link per fingerprint, to the smallest of its local group, and never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import free_name, save

BITS = 64
FAN = 8
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is 1 when over half of the shingles' hashes have it.

    A shingle is ``shingle`` consecutive words, A-Z lower-cased and joined by single spaces, repeats included; a
    shorter text is one shingle. A text without words, or null, has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n]
    stops = ends[min(shingle, len(words)) - 1:] - 1
    counts, hashed = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        part = [hashed(line[i:j], SEED) for i, j in zip(starts[at:at + (1 << 16)].tolist(),
                                                        stops[at:at + (1 << 16)].tolist(), strict=True)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, into: str = "simhash", shingle: int = 3) -> DataFrame:
    """The documents with their fingerprint as a long column."""
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.withColumn(into, F.pandas_udf(batches, "long")("text"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the Gray code's order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(values: np.ndarray, max_bits: int, at_once: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of Gray-sorted distinct values that differ in at most ``max_bits`` bits, in pieces.

    Walks a tree over the values from its top, two nodes at a time. ``ones`` and ``some`` hold, for each node, the
    bits that all and that any of its members have; bits in which these agree are shared by the whole group.
    """
    levels = [(values, values)]
    while len(levels[-1][0]) > FAN:
        starts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    i, j = np.triu_indices(len(levels[-1][0]))
    todo = [(len(levels) - 1, i, j)]
    while todo:
        level, i, j = todo.pop()
        if len(i) > at_once:
            todo += [(level, i[k:k + at_once], j[k:k + at_once]) for k in range(0, len(i), at_once)]
            continue
        ones, some = levels[level]
        differ = (ones[i] & ~some[j]) | (ones[j] & ~some[i])
        near = np.bitwise_count(differ) <= max_bits
        i, j = i[near], j[near]
        if level == 0:
            yield i[i < j], j[i < j]
        elif len(i):
            below, step = len(levels[level - 1][0]), np.arange(FAN)
            left = np.broadcast_to((i * FAN)[:, None, None] + step[:, None], (len(i), FAN, FAN)).ravel()
            right = np.broadcast_to((j * FAN)[:, None, None] + step, (len(i), FAN, FAN)).ravel()
            real = (left <= right) & (right < below)
            todo.append((level - 1, left[real], right[real]))


def local_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For the values that have a partner within ``max_bits`` bits: the value and the first one of its local group."""
    values = np.unique(values)
    values = values[np.argsort(gray_rank(values))]
    group = np.arange(len(values))
    for i, j in near_pairs(values, max_bits):
        while len(i):
            a, b = group[i], group[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    linked = group != np.arange(len(values))
    return values[linked], values[group[linked]]


def _cut(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, from the top, dealt into ``parts`` masks of about equal size."""
    bits = [1 << k for k in reversed(range(BITS)) if free >> k & 1]
    return [sum(bits[len(bits) * k // parts:len(bits) * (k + 1) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _dealt(values: DataFrame, max_bits: int, max_group: int) -> DataFrame:
    """``(fp, mask, block)``: every fingerprint under blocks of bits that at most ``max_group`` of them share."""
    masks, todo, done = [0], values.withColumn("mask", F.lit(0).cast("long")), None
    while True:
        finer = {m: [m | part for part in _cut(~m & (2 ** BITS - 1), max_bits + 1)] for m in masks}
        split = F.coalesce(*[F.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(x)).cast("long") for x in new]))
                             for m, new in finer.items()])
        dealt = save(todo.select("fp", F.explode(split).alias("mask")).withColumn(
            "block", F.col("fp").bitwiseAND(F.col("mask"))), "blocks")
        masks = [x for new in finer.values() for x in new]
        large = dealt.groupBy("mask", "block").count().filter(F.col("count") > max_group).drop("count")
        if min(BITS - m.bit_count() for m in masks) <= max_bits + 1 or large.isEmpty():
            return dealt if done is None else done.unionByName(dealt)
        small = dealt.join(large, ["mask", "block"], "left_anti").select("fp", "mask", "block")
        done = small if done is None else done.unionByName(small)
        todo = dealt.join(large, ["mask", "block"], "left_semi").select("fp", "mask")


def near_links(values: DataFrame, max_bits: int, max_group: int = 32768) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of column ``fp`` within ``max_bits`` bits."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [frame["fp"].to_numpy() for frame in frames]
        if parts:
            a, b = local_links(np.concatenate(parts).view(np.uint64), max_bits)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = _dealt(values, max_bits, max_group)
    tasks = 1 + dealt.count() // max_group
    return dealt.repartition(tasks, "mask", "block").select("fp").mapInPandas(search, "a long, b long")


def _with_root(classes: DataFrame, max_bits: int) -> DataFrame:
    """Rows of distinct fingerprints ``fp`` with the ``root`` of their group, a fingerprint too and never null."""
    roots = connected_components(near_links(classes.select("fp"), max_bits))
    return classes.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, max_bits: int = 2, shingle: int = 3) -> DataFrame:
    """One row ``(doc_id, simhash, component_id)`` per document.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits`` differing bits, the
    document's own included. Null ids are passed over when the smallest is chosen, so it is null only in a group
    without any id. Repeated rows come back as often as they stand in the input, and an empty table gives an empty one.
    """
    marked = save(with_fingerprint(docs.select("doc_id", "text"), "simhash", shingle).select(
        "doc_id", "simhash"), "fingerprints")
    classes = save(marked.groupBy(F.col("simhash").alias("fp")).agg(F.min("doc_id").alias("first")), "classes")
    joined = _with_root(classes, max_bits)
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "root").select(F.col("fp").alias("simhash"), "component_id")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, max_bits: int = 2, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns as in the input.

    Groups are told apart by their texts alone, so ids may be missing or repeated. A row without an id stays only where
    its whole group has none.
    """
    fp, row = free_name(docs, "fp"), free_name(docs, "row")
    marked = save(with_fingerprint(docs, fp, shingle).withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    classes = save(marked.groupBy(F.col(fp).alias("fp")).agg(F.min(order).alias("first")), "classes")
    kept = _with_root(classes, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)
