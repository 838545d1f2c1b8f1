"""Line-first quality rules: clean a text line by line, then reject documents that lose too much.

Every line is judged by itself. A line fails when it is cluttered with symbols or doubled exclamation marks
(punctuation), when it is a row of short entries between separators (navigation), or when it is a stock phrase of web
pages (boilerplate). Failed lines go. A document is kept when it passes the whole-document checks on length and
repetition and when the failed lines held at most ``max_lost`` of its characters.

All rules are column expressions over one row, so a document is judged where it was read and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import free_name, let, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
# Stock phrases of page frames; a short line that holds one is no prose.
BOILERPLATE = (r"(?i)\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|enable javascript"
               r"|accept (all )?cookies|skip to (main )?content|share (this )?on (facebook|twitter)|lorem ipsum)\b")


def repeated_words(tokens: Column) -> Column:
    """Number of words inside windows of five words that occur at least twice in the text.

    Windows are compared by 64-bit hashes. Sorting them with their positions brings equal ones side by side, so the
    cost grows with n log n in the longest text.
    """
    def covered(hashes: Column) -> Column:
        def starts(ranked: Column) -> Column:
            same = F.filter(ranked, lambda e, i: (F.get(ranked, i - 1)["h"] == e["h"]) |
                            (F.get(ranked, i + 1)["h"] == e["h"]))
            return F.sort_array(F.transform(same, lambda e: e["i"]))

        def total(at: Column) -> Column:
            return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, p: F.struct(
                (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])

        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(ranked, starts), total))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(let(tokens, windows), covered))


def line_fails(line: Column) -> Column:
    """True for a line that breaks the punctuation, the navigation or the boilerplate rule."""
    size = F.length(line)
    n_words = F.regexp_count(line, F.lit(r"[^ \t-\r]+"))
    clutter = F.regexp_count(line, F.lit(r"[#*$%&|<>~^{}\\]"))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    separators = F.regexp_count(line, F.lit(r"[ \t][|»›•·>][ \t]"))
    return (((clutter >= 3) & (clutter * 100 > size * 15)) | ((shouts >= 2) & (shouts * 4 > n_words)) |
            ((separators >= 3) & (separators * 4 > n_words)) | ((size < 200) & line.rlike(BOILERPLATE)))


def judge(docs: DataFrame, text: str = "text", max_lost: float = 0.3, into: str = "quality") -> DataFrame:
    """The documents with a struct column ``into`` that holds counts, verdict and cleaned text.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` are counts over the whole text; ``base_failed`` is
    true under 10 words or when over 20 % of the words lie in repeated windows; ``lost_chars`` counts the characters of
    failed lines; ``kept`` is the verdict and ``clean_text`` the text without its failed lines. A null text counts as
    empty and is rejected; its ``clean_text`` is null. Rows are judged one by one, so repeated rows get equal verdicts.
    """
    body, tokens = F.coalesce(F.col(text), F.lit("")), free_name(docs, "tokens")
    lines = F.split(body, "\n")
    w = F.col(tokens)
    filled = F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))
    counted = docs.withColumn(tokens, words(F.col(text)))
    clean = F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n")
    base = counted.withColumn(into, F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.when(F.col(text).isNotNull(), clean).alias("clean_text"))).drop(tokens)
    q = F.col(into)
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    lost = F.length(body) - F.coalesce(F.length(q["clean_text"]), F.lit(0))
    return base.withColumn(into, q.withField("base_failed", failed).withField("lost_chars", lost.cast("long"))
                           .withField("kept", ~failed & (lost <= max_lost * F.length(body))))


def clean_documents(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """The documents worth keeping, without their failed lines; columns as in the input, ``n_chars`` brought up to date."""
    into = free_name(docs, "quality")
    kept = judge(docs, max_lost=max_lost, into=into).filter(F.col(into)["kept"])
    kept = kept.withColumn("text", F.col(into)["clean_text"])
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
