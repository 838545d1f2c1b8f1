"""Language-model scores: how well the rest of the corpus predicts each document, by stupid backoff.

A word's score is the relative frequency of the longest n-gram that ends in it and occurs in another document,
``BACKOFF`` times less for every word of context given up. A document's own n-grams are no evidence for it.

Counts are exact and come from all documents. Documents are dealt into chunks; a chunk lists its distinct n-grams by
hash, with how often it has them. The count tables are partitioned by that hash: each partition adds up what all chunks
list, and joins the totals back to the chunks that asked. A chunk then looks up its words and sums per document. As an
n-gram travels once for each chunk and not for each occurrence, no word is so frequent that it overloads a partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.mixing import count_tokens

BACKOFF = 0.4
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits of sums


def _hashes(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1..order the hash of the n words that end at each word, 0 where the document has fewer; and its owner."""
    known: dict[bytes, int] = {}
    coded = []
    for text in texts:
        words = text.encode().lower().split() if text else []
        for w in set(words):
            if w not in known:
                known[w] = xxhash.xxh64_intdigest(w) | 1
        coded.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    sizes = np.array([len(c) for c in coded], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [np.concatenate([*coded, np.zeros(0, np.uint64)])]
    for n in range(2, order + 1):
        before = np.concatenate((np.zeros(1, np.uint64), grams[-1][:-1]))[:len(owner)]
        mixed = (before * MIX) ^ (before >> np.uint64(29))
        mixed = (mixed + grams[0]) * MIX
        grams.append(np.where(place >= n - 1, (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1), np.uint64(0)))
    return grams, owner


def _distinct(grams: list[np.ndarray], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of all orders by partition and value, how often each occurs, and its partition."""
    hashes, counts = np.unique(np.concatenate(grams), return_counts=True)
    if len(hashes) and hashes[0] == 0:
        hashes, counts = hashes[1:], counts[1:]
    part = ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return hashes[order], counts[order], part[order]


def _ask(order: int, parts: int):
    """The n-grams of a chunk, as one row for each partition that has some. Six bytes of a hash tell them apart there."""
    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, counts, part = _distinct(_hashes(list(frame["text"]), order)[0], parts)
        there, starts = np.unique(part, return_index=True)
        spans = list(zip(starts, [*starts[1:], len(part)], strict=True)) if len(there) else []
        short = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        return pd.DataFrame({"chunk": frame["chunk"].iloc[0], "part": there,
                             "hashes": [short[a:b].tobytes() for a, b in spans],
                             "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in spans]})

    return ask


def _total(frame: pd.DataFrame) -> pd.DataFrame:
    """The count table of one partition, joined back to each chunk's n-grams in the order in which it listed them."""
    short = np.frombuffer(b"".join(frame["hashes"]), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :6] = short
    counts = np.frombuffer(b"".join(frame["counts"]), np.int64)
    hashes, place = np.unique(wide.view("<u8").ravel(), return_inverse=True)
    totals = np.zeros(len(hashes), np.int64)
    np.add.at(totals, place, counts)
    ends = np.cumsum([len(x) // 8 for x in frame["counts"]])
    return pd.DataFrame({"chunk": frame["chunk"], "part": frame["part"],
                         "totals": [x.tobytes() for x in np.split(totals[place], ends[:-1])]})


def _score(order: int, parts: int, total: int):
    """Look up a chunk's words in the counts it got back and average their scores for each document."""
    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        grams, owner = _hashes(list(docs["text"]), order)
        sizes = np.bincount(owner, minlength=len(docs))
        out = pd.DataFrame({"doc_id": docs["doc_id"], "n_words": sizes, "n_backoff": 0, "score": np.nan})
        if not len(owner):
            return out
        hashes = _distinct(grams, parts)[0]
        totals = np.frombuffer(b"".join(answers.sort_values("part")["totals"]), np.int64)
        by_value = np.argsort(hashes)
        hashes, totals = hashes[by_value], totals[by_value]
        others = []  # for each order and word, how often the other documents have the n-gram
        for gram in grams:
            whole, found = gram != 0, np.zeros(len(gram), np.int64)
            at = np.searchsorted(hashes, gram[whole])
            _, same, own = np.unique(owner[whole] * len(hashes) + at, return_inverse=True, return_counts=True)
            found[whole] = totals[at] - own[same]
            others.append(found)
        rest = np.maximum(total - sizes[owner], 1)
        value = np.maximum(others[0], 1) / rest
        for n in range(1, order):
            context = np.concatenate(([0], others[n - 1][:-1]))
            value = np.where(others[n] > 0, others[n] / np.maximum(context, 1), BACKOFF * value)
        out["n_backoff"] = np.bincount(owner, others[-1] == 0, len(docs)).astype(np.int64)
        out["score"] = np.bincount(owner, np.log(value), len(docs)) / np.where(sizes, sizes, np.nan)
        return out

    return score


def score_documents(docs: DataFrame, order: int = 3, chunk_words: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_words, n_backoff, score)`` for each document.

    ``n_backoff`` counts the words whose longest n-gram no other document has; ``score`` is the mean natural logarithm
    of the words' scores, null for a text without words or null. A word that no other document has counts as if one
    had it once. Rows count as separate documents, also where they or their ids repeat.
    """
    slim = docs.select("doc_id", "text")
    total = slim.agg(F.sum(count_tokens(F.col("text")))).first()[0] or 0
    chunks = 1 + total // chunk_words
    dealt = slim.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    asked = dealt.groupBy("chunk").applyInPandas(
        _ask(order, chunks), "chunk long, part long, hashes binary, counts binary")
    answers = asked.groupBy("part").applyInPandas(_total, "chunk long, part long, totals binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _score(order, chunks, total), f"doc_id {kind}, n_words long, n_backoff long, score double")
    return scored.withColumn("score", F.when(~F.isnan("score"), F.col("score")))
