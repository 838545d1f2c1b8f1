"""Line deduplication over levelled sorted runs of line hashes.

A run is a table of (line hash, number of documents) sorted by hash. Each batch of documents is counted, merge-joined
against the runs to leave out lines that are already known to be frequent, and adds the rest as a new run. Whenever
``FANOUT`` runs have gathered on a level they are merged into one run of the next level, so that n batches leave
about log(n) runs to read and every count is rewritten about log(n) times.

A line is compared by its key: the line without surrounding white space, A-Z lower-cased. Keys are counted within the
task that reads them before anything is shuffled, so a line that stands in every document costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import SPACES, free_name, lower_ascii, save

FANOUT = 2


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def key_hashes(text: Column, min_chars: int) -> Column:
    """For each line of a text the hash of its key, null where the key has fewer than ``min_chars`` code points."""
    keys = F.transform(split_lines(text), line_key)
    return F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k)))


class LineRuns:
    """The runs of one corpus; ``add`` takes the next batch, ``frequent`` reads the lines found so far."""

    def __init__(self, min_docs: int, min_chars: int = 1):
        self.min_docs, self.min_chars = min_docs, min_chars
        self.levels: list[list[DataFrame]] = []

    def counts(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        return self._merge(runs) if len(runs) > 1 else runs[0]

    def frequent(self) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` documents hold."""
        return self.counts().filter(F.col("n_docs") >= self.min_docs)

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Count a batch of documents and keep its line counts as a new run."""
        held = docs.select(F.explode(F.array_distinct(key_hashes(F.col(text), self.min_chars))).alias("line"))
        new = held.filter(F.col("line").isNotNull()).groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"))
        if self.levels:
            new = new.join(self.frequent().hint("merge"), "line", "left_anti")
        self._store(new, 0)

    def _store(self, counts: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(save(counts.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merge(full), level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy("line").agg(F.sum("n_docs").alias("n_docs"))


def mark_lines(docs: DataFrame, min_docs: int, min_chars: int = 1, batches: int = 4, into: str = "lines") -> DataFrame:
    """The documents with a struct column ``into``: ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line is dropped from every document when at least ``min_docs`` documents hold its key and the key has at least
    ``min_chars`` code points. ``kept_text`` joins the other lines by newlines. A null text counts as one empty line
    and comes back as an empty text. Every row counts as a document of its own, also where rows or ids repeat.
    """
    runs, doc, body = LineRuns(min_docs, min_chars), F.col("doc_id"), F.col("text")
    for k in range(batches):
        runs.add(docs.filter(F.pmod(F.xxhash64(doc), F.lit(batches)) == k))
    # A document is found again by its id and its text's hash: ids may repeat, and equal texts lose equal lines.
    held = docs.select(doc.alias("id"), F.xxhash64(body).alias("body"), F.posexplode(
        key_hashes(body, min_chars)).alias("at", "line")).filter(F.col("line").isNotNull())
    id_, hash_, drop = (free_name(docs, c) for c in ("id", "body", "drop"))
    drops = held.join(runs.frequent().select("line"), "line", "left_semi").groupBy(
        F.col("id").alias(id_), F.col("body").alias(hash_)).agg(F.collect_list("at").alias(drop)).hint("shuffle_hash")
    found = docs.join(drops, doc.eqNullSafe(F.col(id_)) & (F.xxhash64(body) == F.col(hash_)), "left")
    lines = split_lines(body)
    kept = F.when(F.col(drop).isNull(), lines).otherwise(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drop)), lambda i: F.get(lines, i)))
    return found.withColumn(into, kept).withColumn(into, F.struct(
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(into)).cast("long").alias("n_dropped"),
        F.array_join(into, "\n").alias("kept_text"))).drop(id_, hash_, drop)


def drop_frequent_lines(docs: DataFrame, min_docs: int, min_chars: int = 1) -> DataFrame:
    """The documents without their frequent lines; a document that is left without text goes, as it has nothing to teach.

    Columns are those of the input and ``n_chars`` is brought up to date.
    """
    into = free_name(docs, "lines")
    marked = mark_lines(docs, min_docs, min_chars, into=into)
    kept = marked.filter((F.col(into)["n_dropped"] == 0) | (F.btrim(F.col(into)["kept_text"], F.lit(SPACES)) != ""))
    kept = kept.withColumn("text", F.when(F.col("text").isNotNull(), F.col(into)["kept_text"]))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
