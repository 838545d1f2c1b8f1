"""Benchmark decontamination: find benchmark text in training documents through suffix arrays.

The training text is cut into shards, one for each batch of documents that a task reads. A shard's suffix array lists
its word positions in the order of the words that follow; suffixes whose first words start no benchmark suffix cannot
match and are left out. Every benchmark suffix is binary-searched in the array of every shard, which gives all places
where its next ``window`` words stand verbatim. Matches are then followed to their full length.

The benchmark is sent to the tasks in blocks of at most ``block_words`` words, so its size in memory is bounded and a
benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import free_name

# Letters, digits and all characters beyond ASCII make words; every other byte separates them. A-Z is lower-cased.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
MATCH = ("n_words long, starts array<long>, stops array<long>, items array<string>, "
         "longest struct<size: long, start: long, item: string>")


def words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class BenchmarkSuffixes:
    """One block of benchmark items, as word numbers, with every suffix that has a whole window.

    An item shorter than ``window`` words is one window by itself. Equal windows are kept once, with the list of
    places (item, position) where they start.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        tokens = [(name, words(text)) for name, text in items]
        tokens = [(name, item) for name, item in tokens if item]
        self.number = {w: k for k, w in enumerate(sorted({w for _, item in tokens for w in item}), 1)}
        self.names = np.array([name for name, _ in tokens], dtype=object)
        coded = [np.array([self.number[w] for w in item], np.int64) for _, item in tokens]
        self.text = np.concatenate([np.append(item, -1) for item in coded] + [np.full(window, -1)])
        places = {}
        start = 0
        for item, code in enumerate(coded):
            for at in range(max(1, len(code) - window + 1)):
                places.setdefault(tuple(code[at:at + window].tolist()), []).append((item, start + at))
            start += len(code) + 1
        self.window = window
        self.length = np.array([len(w) for w in places], np.int64)
        self.lead = min(3, int(self.length.min())) if places else 0
        padded = np.array([w + (0,) * (window - len(w)) for w in places], np.int64).reshape(-1, window)
        self.low = self.packed(padded.T)
        beyond = np.arange(window) >= self.length[:, None]
        self.high = self.packed(np.where(beyond, len(self.number) + 1, padded).T)
        self.leads = np.unique(self.lead_key(padded.T)) if places else np.zeros(0, np.int64)
        self.place_item = np.array([i for p in places.values() for i, _ in p], np.int64)
        self.place_at = np.array([a for p in places.values() for _, a in p], np.int64)
        self.place_stop = np.cumsum([len(p) for p in places.values()], dtype=np.int64)

    def lead_key(self, columns) -> np.ndarray:
        """The first words of suffixes as one number; ``columns`` holds the k-th words of all suffixes at k."""
        key = columns[0].copy()
        for k in range(1, self.lead):
            key = key * (len(self.number) + 2) + columns[k]
        return key

    def packed(self, columns) -> list[np.ndarray]:
        """Suffixes as a few numbers each that compare like their words in order."""
        bits = (len(self.number) + 1).bit_length()
        per = 63 // bits
        out = []
        for at in range(0, self.window, per):
            value = np.zeros(len(columns[0]), np.int64)
            for column in columns[at:at + per]:
                value = (value << bits) | column
            out.append(value)
        return out


def _bound(array: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of all ``wanted`` suffixes at once: the first place in ``array`` that is not before them.

    With ``after``, the first place behind all that are equal to them.
    """
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(array[0]), np.int64)
    while (open_ := low < high).any():
        mid = np.where(open_, (low + high) // 2, 0)
        less, same = np.zeros(len(mid), bool), np.ones(len(mid), bool)
        for column, value in zip(array, wanted, strict=True):
            less |= same & (column[mid] < value)
            same &= column[mid] == value
        right = open_ & (less | same if after else less)
        low, high = np.where(right, mid + 1, low), np.where(open_ & ~right, mid, high)
    return low


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges that begin at ``first`` and have ``counts`` members: each member and the range it is from."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner], owner


def search_shard(texts: list[str | None], suffixes: BenchmarkSuffixes) -> pd.DataFrame:
    """Matches of all benchmark suffixes in a shard of documents, one row for each document."""
    get, window = suffixes.number.get, suffixes.window
    coded = []
    for text in texts:
        coded.append(np.array([get(w, 0) for w in words(text)] + [0], np.int64))
    sizes = np.array([len(c) - 1 for c in coded], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    shard = np.concatenate([*coded, np.zeros(window, np.int64)])
    starts_of, stops_of, items_of, longest_of = ([[] for _ in texts] for _ in range(4))

    def found() -> pd.DataFrame:
        return pd.DataFrame({"n_words": sizes, "starts": starts_of, "stops": stops_of, "items": items_of,
                             "longest": [x or None for x in longest_of]})

    if not len(suffixes.length) or not len(texts):
        return found()
    n = starts[-1]
    lead = suffixes.lead_key([shard[k:n + k] for k in range(suffixes.lead)])
    at = np.minimum(np.searchsorted(suffixes.leads, lead), len(suffixes.leads) - 1)
    array = np.flatnonzero(suffixes.leads[at] == lead)
    keys = suffixes.packed([shard[array + k] for k in range(window)])
    order = np.lexsort(keys[::-1])
    array, keys = array[order], [k[order] for k in keys]
    first, stop = _bound(keys, suffixes.low, False), _bound(keys, suffixes.high, True)
    rank, wanted = _spread(first, stop - first)
    if not len(rank):
        return found()
    hit = array[rank]
    edges = np.bincount(hit, minlength=n + 1) - np.bincount(hit + suffixes.length[wanted], minlength=n + 1)
    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    for d, start, stop in zip(np.searchsorted(starts, turns[::2], side="right") - 1, turns[::2], turns[1::2], strict=True):
        starts_of[d].append(start - starts[d])
        stops_of[d].append(stop - starts[d])

    # Every place in the benchmark where the window stands, each with the place in the shard.
    counts = np.diff(suffixes.place_stop, prepend=0)
    place, owner = _spread((suffixes.place_stop - counts)[wanted], counts[wanted])
    here, item, there = hit[owner], suffixes.place_item[place], suffixes.place_at[place]
    doc = np.searchsorted(starts, here, side="right") - 1
    names = pd.DataFrame({"doc": doc, "item": item}).drop_duplicates()
    for d, items in names.groupby("doc")["item"]:
        items_of[d] = sorted({suffixes.names[i] for i in items} - {None})
    # Follow the matches that cannot be extended to the left, until the texts differ.
    begins = (here == 0) | (there == 0) | (shard[here - 1] != suffixes.text[there - 1])
    here, there, item, doc = here[begins], there[begins], item[begins], doc[begins]
    size = suffixes.length[wanted[owner]][begins]
    open_ = np.arange(len(here))
    while len(open_ := open_[shard[here[open_] + size[open_]] == suffixes.text[there[open_] + size[open_]]]):
        size[open_] += 1
    best = pd.DataFrame({"doc": doc, "size": size, "start": here - starts[doc], "item": item}).sort_values(
        ["doc", "size", "start", "item"], ascending=[True, False, True, True]).drop_duplicates("doc")
    for d, length, start, i in best.itertuples(index=False):
        longest_of[d] = {"size": length, "start": start, "item": suffixes.names[i]}
    return found()


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkSuffixes]:
    block, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((name, text))
        size += len(words(text))
        if size >= block_words:
            yield BenchmarkSuffixes(block, window)
            block, size = [], 0
    yield BenchmarkSuffixes(block, window)


def _searcher(sent: Broadcast):
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield search_shard(list(batch), sent.value)

    return F.pandas_udf(search, MATCH)


def _hit_words(starts: Column, stops: Column) -> Column:
    """Number of words inside the union of the spans."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    return F.aggregate(F.sort_array(F.arrays_zip(starts.alias("a"), stops.alias("b"))), begin, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["to"], x["a"]))).alias("n"),
        F.greatest(s["to"], x["b"]).alias("to")), lambda s: s["n"])


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 5_000_000,
                      into: str = "leak") -> DataFrame:
    """The documents with a struct column ``into`` that tells what they share with the benchmark.

    ``n_words`` and ``n_hit`` count the words and those inside any verbatim match of ``window`` words, or of a whole
    shorter item; ``starts`` and ``stops`` give the matched spans; ``items`` lists the ids of the matched items, as
    sorted strings; ``longest`` is the longest match: its size and start in words, and the item. A null text has no
    words. Items with a null or empty text match nothing; a match with an item that has no id counts as a hit but is
    not listed. Every row is searched by itself, so repeated rows get equal results.
    """
    context, parts = docs.sparkSession.sparkContext, []
    for suffixes in _blocks(benchmark, window, block_words):
        parts.append(_searcher(context.broadcast(suffixes))("text"))
    if len(parts) == 1:
        marked = docs.withColumn(into, parts[0])
    else:  # one pass for each block, so that a task holds one block at a time
        id_, hash_ = free_name(docs, "id"), free_name(docs, "body")
        passes = [docs.select(F.col("doc_id").alias(id_), F.xxhash64("text").alias(hash_), part.alias(into))
                  for part in parts]
        every = reduce(DataFrame.unionByName, passes).groupBy(id_, hash_)
        gather = [F.flatten(F.collect_list(f"{into}.{c}")).alias(c) for c in ("starts", "stops")]
        matches = every.agg(F.struct(
            F.max(f"{into}.n_words").alias("n_words"), *gather,
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"{into}.items")))).alias("items"),
            F.max_by(f"{into}.longest", f"{into}.longest.size").alias("longest")).alias(into))
        marked = docs.join(matches, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_)))
        marked = marked.drop(id_, hash_)
    return marked.withColumn(into, F.col(into).withField("n_hit", _hit_words(F.col(into)["starts"], F.col(into)["stops"])))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark text; columns as in the input."""
    into = free_name(docs, "leak")
    return mark_contaminated(docs, benchmark, window, into=into).filter(F.col(into)["n_hit"] == 0).select(*docs.columns)
