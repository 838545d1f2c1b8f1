"""Temperature mixing: bring the sources of a corpus to target weights within a token budget.

A source's weight is its share of all tokens raised to an exponent and normalised. At exponent 1 the mixture is the
corpus itself, at 0 all sources weigh the same. The exponent is found by bisection: first the one whose weights reach a
target entropy, then, if some source would be repeated too often there, the smallest one that respects the limit.

Each source then gets its weight's part of the budget. Its documents are dealt at random into blocks of about
``block_tokens`` tokens; every block is put into a random order for each epoch, and passes through that permutation
until its own part of the budget is spent. Blocks are independent, so a source that holds most of the corpus spreads
over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import free_name, save

STEPS, PASSES = 5, 5  # a pass over the sources takes five bisection steps, by trying 31 inner points at once


def count_tokens(text: Column) -> Column:
    """Words of a text, as a stand-in for its tokens; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _bisect(sizes: DataFrame, measure, wanted: float) -> float:
    """The largest exponent from 0 to 1 at which ``measure`` reaches ``wanted``; the measure falls with the exponent."""
    low, high, n = 0.0, 1.0, 2 ** STEPS
    for _ in range(PASSES):
        step = (high - low) / n
        values = sizes.agg(*[measure(low + step * k) for k in range(1, n)]).first()
        last = max((k for k, v in enumerate(values, 1) if v is not None and v >= wanted), default=0)
        low, high = low + step * last, low + step * (last + 1)
    return high if high == 1.0 else low


def source_weights(sizes: DataFrame, budget: float | None = None, target_entropy: float = 0.95,
                   max_repeats: float = 4.0) -> DataFrame:
    """The table ``(source, tokens)`` with the columns ``exponent``, ``weight`` and ``repeats``.

    ``target_entropy`` is a share of the entropy that equal weights would have. A corpus that is more even than that
    keeps its own shares. ``repeats`` tells how often a source's tokens are used in a budget of ``budget`` tokens, by
    default those of the corpus; ``max_repeats`` bounds it unless the budget is beyond that many copies of the whole
    corpus, in which case all sources are repeated equally. A source without tokens has weight 0.
    """
    total, n = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count_if(F.col("tokens") > 0)).first()
    copies = 1.0 if budget is None or not total else budget / total
    share = F.when(F.col("tokens") > 0, F.col("tokens") / F.lit(float(total or 1)))

    def entropy(x: float) -> Column:
        powers = F.sum(F.pow(share, F.lit(x)))
        return (F.log(powers) - x * F.sum(F.pow(share, F.lit(x)) * F.log(share)) / powers) / F.log(F.lit(float(max(n, 2))))

    def most_repeats(x: float) -> Column:
        return copies * F.max(F.pow(share, F.lit(x - 1))) / F.sum(F.pow(share, F.lit(x)))

    exponent = _bisect(sizes, entropy, target_entropy)
    if copies > max_repeats:
        exponent = 1.0
    elif (sizes.agg(most_repeats(exponent)).first()[0] or 0) > max_repeats:
        exponent = _bisect(sizes, most_repeats, max_repeats)
    powers = sizes.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0] or 1.0
    weight = F.coalesce(F.pow(share, F.lit(exponent)) / powers, F.lit(0.0))
    return sizes.select("source", "tokens", F.lit(exponent).alias("exponent"), weight.alias("weight"),
                        F.coalesce(weight * copies / share, F.lit(0.0)).alias("repeats"))


def mix_sources(docs: DataFrame, budget: float | None = None, target_entropy: float = 0.95, max_repeats: float = 4.0,
                block_tokens: int = 1_000_000, seed: int = 0, into: str = "mix") -> DataFrame:
    """The mixture: every document as often as its source's weight asks for, with a struct column ``into``.

    The struct holds ``tokens``, the source's ``weight``, the ``epoch`` (how many copies came before), the ``block``
    and ``turn``, a random number: a block read by epoch and turn is a new permutation in each epoch. Whole epochs use
    all documents; in the last one a block ends where its part of the budget is spent, to within half a document.

    Null sources form one source. Null and empty texts cost nothing and follow the others. Repeated rows are separate
    documents. An empty table gives an empty mixture.
    """
    names = {c: free_name(docs, c) for c in (
        "tokens", "source_", "weight", "repeats", "blocks", "block", "turn", "epoch", "mark")}
    tokens, of, weight, repeats, blocks, block, turn, epoch, mark = (F.col(x) for x in names.values())
    counted = docs.withColumns({names["tokens"]: count_tokens(F.col("text")), names["mark"]: F.xxhash64("doc_id", "text")})
    sizes = save(counted.groupBy("source").agg(F.sum(tokens).alias("tokens")), "source-sizes")
    weights = save(source_weights(sizes, budget, target_entropy, max_repeats).select(
        F.col("source").alias(names["source_"]), F.col("weight").alias(names["weight"]),
        F.col("repeats").alias(names["repeats"]), F.ceil(F.col("tokens") / block_tokens + 1e-9).alias(names["blocks"])),
        "source-weights")
    dealt = counted.join(weights, F.col("source").eqNullSafe(of))

    def random(*what: Column) -> Column:
        return F.xxhash64(F.lit(seed), *what, mark)

    dealt = dealt.withColumn(names["block"], F.pmod(random(F.lit("block")), blocks)).withColumn(
        names["turn"], random(F.floor(repeats)))
    within = Window.partitionBy(of, block)
    before = F.sum(tokens).over(within.orderBy(turn).rowsBetween(Window.unboundedPreceding, 0)) - tokens / 2
    part = (repeats - F.floor(repeats)) * F.sum(tokens).over(within)
    copies = F.floor(repeats) + F.when(before < part, 1).otherwise(0)
    used = dealt.withColumn(names["epoch"], copies.cast("int")).filter(epoch > 0).withColumn(
        names["epoch"], F.explode(F.sequence(F.lit(0), epoch - 1)))
    return used.withColumn(into, F.struct(
        tokens.alias("tokens"), weight.alias("weight"), epoch.alias("epoch"), block.alias("block"),
        random(epoch.cast("long")).alias("turn"))).drop(*names.values())
