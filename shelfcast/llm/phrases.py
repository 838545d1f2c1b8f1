"""Phrases whose words belong together, such as names and fixed expressions, found by exact counts over a whole corpus.

Counting every phrase by its text would shuffle far more text than the corpus holds. Instead numpy hashes every run of words
through prefix polynomials, and the shuffle adds up these 40-bit fingerprints alone, one phrase length after the other: a
phrase can only be frequent if both its parts without the last and the first word are. The frequent fingerprints go back
to the tasks as a bit table of fixed size, which may let a few rare phrases pass but never drops a frequent one.

A last pass writes out the phrases that are left. Each task keeps the place of one occurrence per fingerprint, compares
all others with the text there, and counts those that differ on their own. The counts are then summed by text, so neither
colliding fingerprints nor the size of the bit table change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import save

CHUNK = 4_000_000  # bytes of text handled at once; a longer text is handled alone
HELD = 2_000_000  # fingerprints that a task adds up before it hands them on
PRINT_BITS = 40  # of a fingerprint; fewer bits shuffle less, and collisions cost time but change no result
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2**bits powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(values: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Polynomial hash of the ``length`` values from each start on, by differences of one prefix polynomial."""
    power, inverse = _powers(max(int(len(values)).bit_length(), 16))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=prefix[1:])
    return (prefix[starts + length] - prefix[starts]) * inverse[starts]


class _Words:
    """The words of some texts in order, each as its number in ``distinct``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        """``data`` holds the texts' bytes one after the other, ``ends`` where each of them ends."""
        kind = _KIND[data]
        inside = kind == _WORD
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = ends[(ends > 0) & (ends < len(data))]
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        starts = np.flatnonzero(first)
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(np.flatnonzero(last) + 1 - starts, out=offsets[1:])
        spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]]))
        coded = spelled.dictionary_encode()
        self.ids, self.distinct = coded.indices.to_numpy(), coded.dictionary
        self.doc = np.searchsorted(ends, starts, side="right")
        pieces = np.cumsum(kind == _BREAK, dtype=np.int32)[starts]
        self.joined = (pieces[1:] == pieces[:-1]) & (self.doc[1:] == self.doc[:-1])  # to the next word
        letters = np.frombuffer(self.distinct.buffers()[2] or b"", np.uint8)
        at = np.frombuffer(self.distinct.buffers()[1] or b"\0" * 4, np.int32)[:len(self.distinct) + 1]
        self.hashes = _mix(_runs(_CODES[letters], at[:-1], np.diff(at)))[self.ids]

    def prints(self, length: int, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``length`` words start, and their fingerprints; ``salt`` sets the texts' languages apart."""
        whole = np.ones(max(len(self.ids) - length + 1, 0), bool)
        for k in range(length - 1):
            whole &= self.joined[k:k + len(whole)]
        starts = np.flatnonzero(whole)
        prints = _mix(_runs(self.hashes, starts, length) + salt[self.doc[starts]])
        return starts, prints >> np.uint64(64 - PRINT_BITS)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array, np.ndarray]]:
    """(words, language of each text, salt of each text) for chunks of whole texts."""
    for batch in batches:
        texts, langs = batch.column("text"), batch.column("lang").dictionary_encode()
        salts = _mix(np.array([hash_ for hash_ in map(_text_hash, langs.dictionary.to_pylist())], np.uint64))
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(int(np.searchsorted(offsets, offsets[at] + CHUNK, side="right")) - 1, at + 1)
            words = _Words(data[offsets[at]:offsets[to]], offsets[at + 1:to + 1] - offsets[at])
            yield words, langs.slice(at, to - at), salts[langs.indices.to_numpy()[at:to]]
            at = to


def _text_hash(text: str) -> int:
    return int.from_bytes(text.encode()[-8:], "little") + len(text) * BASE & 2**64 - 1


def _passes(table: Broadcast | None, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit set."""
    if table is None:
        return np.ones(len(prints), bool)
    bits = table.value
    spot = prints >> np.uint64(PRINT_BITS - 5 - len(bits).bit_length())
    return bits[spot >> np.uint64(6)] >> (spot & np.uint64(63)) & np.uint64(1) == 1


def _summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.diff(prints, prepend=prints[:1] + np.uint64(1)))
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _count_prints(length: int, shorter: Broadcast | None):
    """A task: fingerprints of phrases of one length with their counts, where both parts of the phrase may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

        def out(prints, counts):
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "n"])

        for words, _, salt in _chunks(batches):
            starts, prints = words.prints(length, salt)
            if shorter is not None:
                at, parts = words.prints(length - 1, salt)
                hopeful = np.zeros(len(words.ids) + 1, bool)
                hopeful[at] = _passes(shorter, parts)
                prints = prints[hopeful[starts] & hopeful[starts + 1]]
            held.append(_summed(prints, np.ones(len(prints), np.int64)))
            if sum(len(p) for p, _ in held) > HELD:
                held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
                if len(held[0][0]) > HELD // 2:
                    yield out(*held.pop())
        if held:
            yield out(*_summed(*map(np.concatenate, zip(*held, strict=True))))

    return run


def _spell(tables: list[Broadcast]):
    """A task: the phrases with frequent fingerprints as text, with their counts; the empty phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, salt in _chunks(batches):
            n_words = np.bincount(langs.indices.to_numpy()[words.doc], minlength=len(langs.dictionary))
            yield _phrases(langs.dictionary, pa.array([""] * len(n_words)), n_words)
            for length, table in enumerate(tables, 1):
                starts, prints = words.prints(length, salt)
                some = _passes(table, prints)
                starts, prints = starts[some], prints[some]
                while len(starts):
                    _, first, group, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                    place = starts[first]  # one occurrence of each fingerprint, to compare all others with
                    same = np.ones(len(starts), bool)
                    for k in range(length):
                        same &= words.ids[starts + k] == words.ids[place[group] + k]
                    if not same.all():
                        counts = np.bincount(group[same], minlength=len(place))
                    spelled = [words.distinct.take(pa.array(words.ids[place + k])) for k in range(length)]
                    text = pc.binary_join_element_wise(*spelled, " ") if length > 1 else spelled[0]
                    of = langs.indices.to_numpy()[words.doc[place]]
                    order = pc.sort_indices(text)  # neighbours with equal beginnings compress well
                    yield _phrases(langs.dictionary.take(pa.array(of)).take(order), text.take(order), counts[order.to_numpy()])
                    starts, prints = starts[~same], prints[~same]

    return run


def _phrases(lang: pa.Array, phrase: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(counts.astype(np.int64))], ["lang", "phrase", "n"])


def _bit_table(prints: DataFrame, bits: int) -> Broadcast:
    """A table of 2**bits bits in which the bit of every fingerprint is set; its size doesn't depend on the data."""
    spots = prints.select(F.shiftright("print", PRINT_BITS - bits).alias("spot"))
    found = spots.groupBy(F.shiftright("spot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(spot & 63 AS INT))")).alias("set")).toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found["at"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    return prints.sparkSession.sparkContext.broadcast(table)


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, text_col: str = "text", lang_col: str = "lang",
                  filter_bits: int = 26) -> DataFrame:
    """(lang, phrase, n) for all phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language.

    Texts are lower-cased (A-Z), and phrases don't reach over punctuation or line ends. Overlapping occurrences all
    count. The empty phrase stands for any word: its count is the number of words of the language, however small. Null
    texts are empty, and a null language is ``und``. ``filter_bits`` sets the size of the bit table (2**26 bits are
    8 MB): a larger one saves shuffling when far more phrases are frequent, and changes no result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tables: list[Broadcast] = []
    for length in range(1, max_words + 1):
        counted = texts.mapInArrow(_count_prints(length, tables[-1] if tables else None), "print long, n long")
        tables.append(_bit_table(counted.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count),
                                 filter_bits))
    return texts.mapInArrow(_spell(tables), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, inside_pct: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than apart.

    Returns (lang, rank, phrase, a, l, r, n, score). A phrase with count a, cut into two parts with counts l and r, scores
    floor(1000000 * a * a / (l * r)); its weakest cut counts, the first of several. n is the number of words of the language.
    A phrase is left out if a longer one that holds it occurs at least ``inside_pct`` percent as often. Ties go to the
    more frequent phrase, then to the first by its bytes. An empty table gives no rows; other columns are ignored. See
    ``count_phrases`` for what counts as a phrase and for null values.
    """
    counted = save(count_phrases(docs, max_words, min_count, text_col, lang_col), "phrases")
    words = F.split("phrase", " ")
    found = counted.filter(F.size(words) > 1).select("lang", "phrase", words.alias("words"), F.col("n").alias("a"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    def counts(name: str, of: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(of))

    size = F.size("words")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    exact = "decimal(15,0)"
    scored = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr(f"(1000000BD * CAST(a AS {exact}) * CAST(a AS {exact})) div (CAST(l AS {exact}) * CAST(r AS {exact}))"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.filter(size > 2).select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: part(at, n))))
    ).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = weakest.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_pct * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(counted.filter("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"),
        "n", F.col("cut.score").alias("score"))
