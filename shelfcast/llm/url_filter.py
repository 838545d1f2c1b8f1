"""URL filtering: rules on hosts and paths, and a list of blocked pages behind a Bloom filter.

Addresses are compared in a canonical form, so that variants of one page (http or https, ``www.``, tracking
parameters, a fragment, a final slash) count as the same. The list becomes a blocked Bloom filter: each address sets
four bits of one 64-bit word, and a lookup reads that word alone. The filter has at most ``max_words`` words and is
sent to every task. Pages it lets through are done; the possible hits, few of them false, are joined to the list itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import free_name, lower_ascii

TRACKING = r"(?i)(^|&)(utm_[^&=]*|ref|fbclid|gclid|mc_[ce]id|igshid)(=[^&]*)?(?=&|$)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty for a null or relative address."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """Host, path and meaningful query of an address in one spelling; null for a null address."""
    where = F.regexp_replace(F.regexp_replace(host(url), r"^www\.", ""), r":(80|443)?$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), TRACKING, "")
    fields = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda x: x != "")), "&")
    return F.when(url.isNotNull(), F.concat(where, F.regexp_replace(path(url), r"/+$", ""),
                                            F.when(fields != "", F.concat(F.lit("?"), fields)).otherwise("")))


def matching_rule(url: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule ``host/path`` fits its host and all subdomains where the address' path starts with the rule's.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), -r[0].index("/"), r[0])):
        domain, slash, start = rule.partition("/")
        at_home = (host(url) == domain) | host(url).endswith("." + domain)
        fits.append(F.when(at_home & path(url).startswith(slash + start), F.struct(
            F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _word(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), key), F.lit(n_words))


def _bits(key: Column) -> Column:
    hashed, out = F.xxhash64(F.lit("bits"), key), F.lit(0).cast("long")
    for k in range(4):
        at = F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return out


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]], max_words: int = 1 << 20,
                into: str = "access") -> DataFrame:
    """The pages with a struct column ``into``: ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    A rule decides where one fits. Elsewhere a page is blocked when the table ``listed`` has its ``url``, in any
    spelling, and allowed otherwise. Null addresses fit no rule, are never listed and so are allowed. The list may
    repeat addresses and hold nulls. Every page comes back once for each of its rows.
    """
    key, word, bits, known = (free_name(pages, c) for c in ("url_key", "bloom_word", "bloom_bits", "known"))
    keys = listed.select(canonical(F.col("url")).alias(known)).filter(F.col(known).isNotNull()).distinct()
    n_words = min(max_words, 1 + keys.count() // 4)  # 16 bits for each address
    bloom = keys.groupBy(_word(F.col(known), n_words).alias(word)).agg(F.bit_or(_bits(F.col(known))).alias(bits))
    keyed = pages.withColumn(key, canonical(F.col("url")))
    probed = keyed.withColumn(word, _word(F.col(key), n_words)).join(F.broadcast(bloom), word, "left")
    possible = F.col(key).isNotNull() & F.coalesce(
        F.col(bits).bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)), F.lit(False))
    hits = probed.filter(possible).join(keys, F.col(key) == F.col(known), "left")
    both = hits.unionByName(probed.filter(~possible).withColumn(known, F.lit(None).cast("string")))
    rule, on_list = matching_rule(F.col("url"), rules), F.col(known).isNotNull()
    return both.withColumn(into, F.struct(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), rule["rule"].alias("rule"),
        on_list.alias("listed"), F.coalesce(rule["verdict"], F.when(on_list, "block").otherwise("allow")).alias("verdict"),
    )).drop(key, word, bits, known)
