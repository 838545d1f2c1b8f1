"""Hard negatives, phrases and language identification over small rows made up for the test, odd ones included."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import hard_negatives, language_id, phrases

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ----- hard negatives -----------------------------------------------------------------------

def mined(rows, is_anchor, k=5, m=10):
    """{(anchor, positive, rank, negative, positive score, negative score)} by comparing all pairs."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    out = set()
    for i in np.flatnonzero([is_anchor(x) for x in ids]):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:k]:
            fit = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(*map(int, (ids[i], ids[p])), n, *map(int, (ids[j], score[p], score[j]))) for n, j in enumerate(fit[:m], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(k, (centres[k % 4] + rng.normal(size=20) * (k % 3)).tolist(), (k // 2) % 4) for k in range(400)]
    rows += [(1000 + k, rows[8][1], k % 3) for k in range(60)]  # many copies of one vector: ties
    rows += [(2000, [-x for x in rows[0][1]], 7), (2010, [0.0] * 20, 8), (2020, [0.0] * 20, 8), (2021, [0.0] * 20, 1)]
    return rows


def test_hard_negatives_equal_all_pairs(spark, vectors):
    odd = [(5000, None, 1), (5010, [None] + [1.0] * 19, 1), (5020, [float("nan")] * 20, 1), (5030, [float("inf")] * 20, 2),
           (5040, [1.0] * 20, None), (5050, [1e30] * 20, 1)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int").withColumns(
        {c: F.lit("own") for c in ("id", "vector", "block", "rank", "_anchor")})
    single = [(i, np.float32(v).tolist(), y) for i, v, y in vectors]
    for block_rows in (200_000, 60):
        found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=block_rows).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == mined(single, lambda i: i % 10 == 0)


def test_hard_negatives_of_repeated_and_missing_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [9.0, 0.0], 1), (2, [1.0, 1.0], 1), (3, [0.5, 9.0], 2), (4, [0.5], 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 4, 65536, 32768)]
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") == 1).collect() == []


def test_pairs_above_a_threshold_skip_no_pair():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(300, 30)) * 50 * rng.random((300, 1)) * np.linspace(2, 0, 30))
    for least in (-1e9, 0.0, 5_000.0, 40_000.0):
        score = rows[:20] @ rows.T
        a, r, s = hard_negatives.pairs_above(rows[:20], rows, np.full(20, least))
        assert set(zip(a, r, strict=True)) == set(zip(*np.nonzero(score >= least), strict=True)) and (s == score[a, r]).all()


# ----- phrases ------------------------------------------------------------------------------

def phrase_counts(rows, max_words):
    found = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und", ""] += len(words)
            found.update((lang or "und", " ".join(words[k:k + n])) for n in range(1, max_words + 1)
                         for k in range(len(words) - n + 1))
    return found


def ranked(rows, max_words, min_count, top):
    count = phrase_counts(rows, max_words)
    found = {k: n for k, n in count.items() if " " in k[1] and n >= min_count}
    longer = Counter()
    for (lang, phrase), n in found.items():
        words = phrase.split(" ")
        for inner in {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {phrase}:
            longer[lang, inner] = max(longer[lang, inner], n)
    out = []
    for (lang, phrase), a in found.items():
        words = phrase.split(" ")
        cuts = [(count[lang, " ".join(words[:k])], count[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
        if not longer[lang, phrase] or 100 * longer[lang, phrase] < 50 * a:
            out.append((lang, -score, -a, phrase.encode(), *cuts[k]))
    ranks, rows_out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows_out.append((lang, ranks[lang], phrase.decode(), -a, left, right, count[lang, ""], -score))
    return rows_out


TEXTS = [("en", "New York is big. New York, new york city; New\tYork  City!"), ("en", "a b a b a b a b a"), ("en", None), (None, ""),
         (None, "ÄÖ ÄÖ äö\nÄÖ ÄÖ\r\nx\x0by\x0cz"), ("fr", "New York est grand? \x00 \x00 😀 😀 😀"), ("fr", " . , ; "), ("de", "wort"),
         ("de", "sehr lang " * 30_000), ("en", "new york city hall " * 40)]


@pytest.mark.parametrize("filter_bits", [7, 26])
def test_phrases_equal_plain_counts(spark, filter_bits):
    rows = TEXTS + TEXTS[:5]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns(
        {c: F.lit("own") for c in ("phrase", "n", "print", "a", "rank")}).repartition(3)
    found = phrases.count_phrases(docs, 3, 2, filter_bits=filter_bits).collect()
    want = {(*k, n) for k, n in phrase_counts(rows, 3).items() if n >= 2 or not k[1]}
    assert {tuple(r) for r in found if r["n"]} == {r for r in want if r[2]} and len(found) == len(set(found))


def test_collocations_equal_plain_ranking(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, text string").repartition(2)
    for max_words, min_count, top in ((3, 2, 2000), (4, 3, 3)):
        found = phrases.collocations(docs, max_words, min_count, top).collect()
        assert sorted(map(tuple, found)) == sorted(ranked(TEXTS, max_words, min_count, top))
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_colliding_fingerprints_are_told_apart_by_their_text(monkeypatch):
    class Everything:
        value = np.full(1, 2**64 - 1, np.uint64)

    monkeypatch.setattr(phrases, "_mix", lambda x: x & np.uint64(3))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": ["a b c a b", "c a b d", "b b b"]})
    found = Counter()
    for part in phrases._spell([Everything(), Everything()])(iter([batch])):
        for row in part.to_pylist():
            found[row["lang"], row["phrase"]] += row["n"]
    assert found == phrase_counts([("en", t) for t in batch["text"].to_pylist()], 2)


# ----- languages ----------------------------------------------------------------------------

SOUNDS = {"en": "the and ing tion with of", "de": "der und schaft ung mit von", "fr": "le et eaux tion avec de", "es": "el y ción ando con de",
          "xx": "kwa zulu mbo nga hlo ndi"}


def made_up(language, seed):
    """Invented words in the sound of a language."""
    rng = np.random.default_rng(seed)
    parts = SOUNDS[language].split()
    return " ".join("".join(rng.choice(parts, rng.integers(1, 3))) for _ in range(30))


def test_languages_of_held_out_texts(spark):
    known = [(made_up(lang, k), lang) for lang in SOUNDS for k in range(40)] + [(None, "en"), ("123", "de"), ("abc", None)]
    fresh = [(made_up(lang, 1000 + k), lang) for lang in SOUNDS for k in range(20)]
    odd = [(None, None), ("", None), ("12 !? 3", None), (made_up("de", 5) * 3000, "de")]
    model = language_id.fit(spark.createDataFrame(known, "text string, lang string"))
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["es", "fr"], ["xx"]] and len(model.duels) == 2
    rows = model.predict(spark.createDataFrame(fresh + odd, "text string, lang string").withColumn("language", F.lit(1)))
    told = rows.select("text", "lang", "language.lang", "language.score").collect()
    assert all(0 <= r[3] <= 1 for r in told)
    assert [tuple(r[2:]) for r in told if r[1] is None] == [("und", 0.0)] * 3
    assert np.mean([r[1] == r[2] for r in told if r[1]]) > 0.95


def test_languages_with_little_to_learn(spark):
    texts = spark.createDataFrame([("hello there", "en"), ("bonjour", None)], "text string, lang string")
    nothing, one = language_id.fit(texts.limit(0)), language_id.fit(texts)
    assert {r["language"]["lang"] for r in nothing.predict(texts).collect()} == {"und"}
    assert {tuple(r["language"]) for r in one.predict(texts).collect()} == {("en", 1.0)}
