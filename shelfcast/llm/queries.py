"""The corpus operators applied to the tables of one folder, each with its production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (decontaminate, language_id, line_dedup, lm_score, mixing, phrases, pii, quality, secret_scan,
                           simhash, warc)
from shelfcast.llm.text import save
from shelfcast.plans.workspace import shared_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _sha256(text) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold text of the benchmark: words hit, items found and the longest match."""
    leak = F.col("leak")
    marked = decontaminate.mark_contaminated(read(spark, folder, "documents").select("doc_id", "text"),
                                             read(spark, folder, "benchmark"), window=10)
    return marked.select("doc_id", leak["n_words"].alias("n_words"), leak["n_hit"].alias("n_hit"),
                         F.size(leak["items"]).cast("long").alias("n_items"),
                         _sha256(F.array_join(leak["items"], ",")).alias("items_sha256"),
                         (leak["n_hit"] > 0).alias("contaminated"), leak["longest"].alias("longest_match"))


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once the lines that ten or more documents share are dropped everywhere."""
    lines = F.col("lines")
    marked = line_dedup.mark_lines(read(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return marked.select("doc_id", lines["n_lines"].alias("n_lines"), lines["n_dropped"].alias("n_dropped"),
                         _sha256(lines["kept_text"]).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"), max_bits=2, shingle=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for each document."""
    q = F.col("quality")
    judged = quality.judge(read(spark, folder, "documents").select("doc_id", "text"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
    return judged.select("doc_id", *[q[c].alias(c) for c in columns])


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys and other secrets."""
    found = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), _sha256(listed(base)).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("literal").alias("n_literal"))


def private_text(spark: SparkSession, folder: str, key: str = "set your own key") -> DataFrame:
    """The documents with surrogates in place of personal data.

    ``n_collisions`` is the same in all rows: how many surrogates of the whole corpus stand for more than one value, and
    values for more than one surrogate. It is 0 as long as people and numbers stay distinct and recognisable.
    """
    private = save(pii.pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), key).select(
        "doc_id", "private.*"), "private")
    return private.select("doc_id", F.size("entities").cast("long").alias("n_entities"), "text", "entities",
                          F.lit(pii.collisions(private).count()).cast("long").alias("n_collisions"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return lm_score.score_documents(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and report the records as they are read back."""
    archives = warc.write_archives(read(spark, folder, "pages"), f"{shared_work_dir(spark)}/warc-{uuid.uuid4().hex}")
    records = warc.read_archives(archives, with_payload=False)

    def page(record_id: str) -> F.Column:
        return F.regexp_extract(record_id, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "intact")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training mixture: which documents to read in which epoch, block and order."""
    mixed = mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "mix.*")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that belong together most, for each language."""
    return phrases.collocations(read(spark, folder, "documents"), max_words=3, min_count=10, top=2000)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.filter(~held_out))
    return model.predict(docs).select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                                      F.col("language.score").alias("score"))
