"""Every corpus operator against its plain version, over small rows made up for the test, odd ones included."""

import io
import re
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (components, decontaminate, given_names, line_dedup, lm_score, mixing, pii, quality, queries,
                           secret_scan, simhash, url_filter, warc)

WORDS = "lorem ipsum dolor sit amet consetetur sadipscing elitr sed diam nonumy eirmod tempor invidunt ut labore".split()
PROSE = [" ".join(WORDS[(k * j + j // 5) % 16] + str(k * j % 7) for j in range(60)) + "." for k in range(1, 8)]
ITEM = "the quick brown fox jumps over the lazy dog while Ärger waits for 12 more people at home"
TEXTS = [None, "", " \n\t\n", "Hi!", *PROSE, PROSE[0], PROSE[0] + " x", PROSE[1].upper(), PROSE[2].replace(" ", "\n"),
         f"Start. {ITEM.upper()}! End", f"{PROSE[3]}\n{ITEM[:60]}", "short item", "A\r\n b \na\n\x0bA ", "ÄÖ é x\x00y 😀 😀",
         "a b c d e " * 40, "x" * 300_000, (PROSE[4] + "\n") * 300]
DOCS = list(enumerate(TEXTS))
ITEMS = [(1, ITEM), (2, "Short item"), (3, None), (4, ""), (5, ITEM), (10, " ".join(ITEM.split()[3:])), (None, "x y")]
# Columns that bear the names which the operators use themselves.
CLASHES = ["quality", "tokens", "leak", "lines", "ID", "body", "drop", "mix", "block", "component_id", "kept_id", "weight"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(DOCS, "doc_id long, text string").withColumns(
        {"source": F.when(F.col("doc_id") > 2, F.concat(F.lit("s"), (F.col("doc_id") % 3).cast("string"))),
         "n_chars": F.length("text").cast("long")})
    return rows.repartition(3)


@pytest.fixture(scope="module")
def clashing(docs):
    return docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).withColumns(
        {c: F.lit("own") for c in CLASHES})


def by_id(rows):
    return {r[0]: tuple(r[1:]) for r in rows.collect()}


def test_quality_counts(docs):
    q = F.col("quality")
    found = by_id(quality.judge(docs).select("doc_id", *[q[c] for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]))
    assert found == {doc: brute.quality_counts(text) for doc, text in DOCS}


def test_quality_lines(spark):
    clean = "This is a plain sentence that goes on for a while, and nothing is wrong with it at all."
    menu, noise = "Home | News | Shop | Help | About", "BUY!! NOW!! CHEAP!! PILLS!!"
    more = "Another line tells something else, so that few words come twice in this one document."
    rows = [(1, clean), (2, f"{clean}\n{menu}\n{more}"), (3, f"{menu}\n{noise}\n{clean}"), (4, noise * 9)]
    kept = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(kept) == {1: (clean,), 2: (f"{clean}\n{more}",)}


def test_frequent_lines(docs):
    for batches, min_chars in ((1, 1), (4, 1), (3, 2)):
        lines = line_dedup.mark_lines(docs, 2, min_chars, batches).select("doc_id", "lines.*")
        assert by_id(lines) == brute.frequent_lines(DOCS, 2, min_chars)


def test_near_duplicates(docs):
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {d: (f % 2**64, c) for d, (f, c) in found.items()} == brute.near_groups(DOCS)
    wide = by_id(simhash.near_duplicate_groups(docs, max_bits=9, shingle=1))
    assert {d: (f % 2**64, c) for d, (f, c) in wide.items()} == brute.near_groups(DOCS, 9, 1)


def test_one_document_stays_of_each_group(spark):
    """Different texts stay, whether their ids are missing or the same."""
    rows = [(None, PROSE[0]), (None, PROSE[1]), (None, PROSE[1]), (7, PROSE[2]), (7, PROSE[3]), (3, PROSE[3]), (None, PROSE[3])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, PROSE[0]), (None, PROSE[1]), (7, PROSE[2]), (3, PROSE[3])])


def test_crowded_blocks_are_dealt_again(spark):
    """Fingerprints that agree in most bits, with room for few in a group."""
    values = [(0x5A5A << 40) ^ (k * 37 % 1024) << 5 for k in range(300)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 1, max_group=16)
    roots = by_id(components.connected_components(links))
    seen, groups = set(), []
    for v in values:
        todo, group = [v], set()
        while todo:
            x = todo.pop()
            if x not in group:
                group.add(x)
                todo += [y for y in values if (x ^ y).bit_count() <= 1]
        if v not in seen and len(group) > 1:
            groups.append(group)
        seen |= group
    assert roots == {x: (min(g),) for g in groups for x in g}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 400), (400, 400), (None, 3)], "a long, b long")
    assert by_id(components.connected_components(links)) == {k: (0,) for k in range(201)} | {400: (400,), 500: (400,)}


def test_contamination(spark, docs):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = brute.contamination(DOCS, ITEMS)
    for block_words in (10**6, 5):
        marked = decontaminate.mark_contaminated(docs, bench, block_words=block_words)
        found = by_id(marked.select("doc_id", "leak.n_words", "leak.n_hit", "leak.items"))
        assert found == expected
    assert by_id(marked.select("doc_id", "leak.longest.size"))[15] == (len(ITEM.split()),)
    clean = decontaminate.drop_contaminated(docs, bench).select("doc_id")
    assert set(by_id(clean)) == {d for d, (_, hit, _) in expected.items() if not hit}


def test_weights_meet_their_targets(spark):
    sizes = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100), (None, 0)], "source string, tokens long")
    even = {r["source"]: r for r in mixing.source_weights(sizes, target_entropy=0.9, max_repeats=100).collect()}
    entropy = -sum(r["weight"] * __import__("math").log(r["weight"], 3) for r in even.values() if r["weight"])
    assert entropy == pytest.approx(0.9, abs=1e-4) and even[None]["weight"] == 0
    limited = mixing.source_weights(sizes, target_entropy=0.9, max_repeats=3).collect()
    assert max(r["repeats"] for r in limited) == pytest.approx(3, abs=1e-3)
    assert sum(r["weight"] for r in limited) == pytest.approx(1)


def test_mixture_spends_its_budget(spark):
    rows = [(k, "w " * (5 + k % 7), "big" if k % 10 else "small") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, budget=30_000, target_entropy=1.0, block_tokens=2000).select("doc_id", "source", "mix.*")
    used = mixed.collect()
    spent = Counter()
    for r in used:
        spent[r["source"]] += r["tokens"]
    assert sum(spent.values()) == pytest.approx(30_000, rel=0.01)
    assert spent["small"] == pytest.approx(4 * sum(5 + k % 7 for k in range(0, 3000, 10)), rel=0.01)  # the limit of repeats
    copies = Counter(r["doc_id"] for r in used if r["source"] == "small")
    assert max(copies.values()) - min(copies.values()) <= 1 and len(copies) == 300


def test_scores(docs):
    found = by_id(lm_score.score_documents(docs, chunk_words=500))
    expected = brute.backoff_scores(DOCS)
    assert {d: x[:2] for d, x in found.items()} == {d: x[:2] for d, x in expected.items()}
    assert [found[d][2] for d, _ in DOCS] == [x and pytest.approx(x) for x in (expected[d][2] for d, _ in DOCS)]


def test_scores_see_two_words_of_context(spark):
    """Every pair of words is known from other documents, but only the first text's triples are."""
    texts = ["a b c", "a b c", "x b d", "a b d"]
    found = by_id(lm_score.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0][1] == 2 and found[3][1] == 3  # the first two words of a text never have two before them


def test_secrets():
    """Credentials are made up for the test."""
    text = 'é KEY = "Zx81kQpw77LmN2"\nuser = "someone"\ndb_password = KEY\nToken: abcdef9\ntoken: short\nAKIA' + "Q7" * 9
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.scan(text)]
    assert found == [("literal", "Zx81kQpw77LmN2"), ("assign", "Token: abcdef9"), ("access", "AKIA" + "Q7" * 9)]
    assert secret_scan.scan(None) == secret_scan.scan("") == secret_scan.scan('client_secret_key = "changeme"') == []


@pytest.mark.parametrize("text, secrets", [
    ("<user><password>Zx81kQpw77</password></user>", ["Zx81kQpw77"]),
    ('set("db.credentials", "Zx81kQpw77")', ["Zx81kQpw77"]),
    ('os.environ["AUTH_PASS"] = "Zx81kQpw77"', ["Zx81kQpw77"]),
    ('<add key="dbCredentials" value="Zx81kQpw77" />', ["Zx81kQpw77"]),
    ("- name: DB_PWD\n  value: Zx81kQpw77\n- name: DB_USER\n  value: Ab81kQpw77", ["Zx81kQpw77"]),
    ('pwd = "Zx8" + "1kQ" \\\n  "pw77"', ['Zx8" + "1kQ" \\\n  "pw77']),
    ('pwd = (\n    "Zx81"\n    "kQpw77")\n"other"', ['Zx81"\n    "kQpw77']),
    ("'pwd': 'Zx81kQpw77'\n'user': 'Ab81kQpw77'", ["Zx81kQpw77"]),
    ('pwd = """Zx81kQpw77"""', ["Zx81kQpw77"]),
    ('K = "Zx81kQpw77"\n# K = "Ab81kQpw77"\n/* K = "Cd81kQpw77"\n*/\npwd = K', ["Zx81kQpw77"]),
    ('# pwd = "Zx81kQpw77"', ["Zx81kQpw77"]),
    ('help = "say pwd = Zx81kQpw77 to enter"', []),
    ("pwd = readTheFile99(path)", []),
    ('log("the pwd was changed", user) or 5" wide, the users\' pwd: "Zx81kQpw77"', ["Zx81kQpw77"]),
    ('pwd = "', []), ("pwd =", []), ("<pwd> </pwd>", []), ('("', []),
])
def test_assigned_secrets(text, secrets):
    """Credentials are made up for the test."""
    found = secret_scan.scan(text)
    assert [text[a:b] for a, k, b in found if secret_scan.KINDS[k] == "literal"] == secrets


def test_fixed_patterns_over_odd_rows(spark):
    """Through Spark, against a search that knows nothing of assignments. Credentials are made up for the test."""
    texts = [None, "", "token=abcdef", "PASSWD\': x.y=z-1", "api_key :  \"12345\"", "AKIA" + "Z" * 16, "AKIA" + "Z" * 15, "0f" * 12,
             "0f" * 11 + "0", "é token: " + "0a" * 14, 'token = "a', "\\\"" * 100_000, "/* <!-- ( \" ' " * 30_000, "> " * 100_000, "a=" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string").withColumn("kind", F.lit("own"))
    patterns = {"assign": r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA([A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 16, "hex": 24}

    def plain(text):
        found = [(m.start(), list(patterns).index(k), k, m.end()) for k, p in patterns.items()
                 for m in re.finditer(p, text or "", re.I | re.A if k == "assign" else 0) if len(m[1]) >= least[k]]
        return [(k, a, b) for a, _, k, b in sorted(found)]

    got = secret_scan.find_secrets(rows).collect()
    assert len(got) == 2 * len(texts) and {r["kind"] for r in got} == {"own"}
    for r in got:
        assert [tuple(s) for s in r["secrets"] if s["kind"] != "literal"] == plain(r["text"])
    assert secret_scan.find_secrets(rows.limit(0)).collect() == []


def test_surrogates(spark):
    """People and numbers are made up for the test."""
    texts = ["Anna Schmidt (anna.s@mail.example.com, +49 301 555 1234) met Robert Jones. Schmidt left 10.0.0.1.",
             "Mr Jones and Мария Иванова paid with 4111111111111111; ANNA.S@mail.example.com", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    private = pii.pseudonymise(rows, "a key").select("doc_id", "private.*").cache()
    new, found = by_id(private.select("doc_id", "text")), by_id(private.select("doc_id", "entities"))
    assert new[2] == (None,) and new[3] == ("",)
    assert not re.search(r"Anna|Schmidt|Jones|301 555|4111|10\.0\.0\.1|Мария|Иванова", new[0][0] + new[1][0])
    said = {d: [e["surrogate"] for e in x[0]] for d, x in found.items()}
    assert said[0][0] in pii.GIVEN["Anna"] and said[0].count(said[0][1]) == 2  # same gender; the surname stays one person's
    assert pii.collisions(private).isEmpty()
    card = next(e["surrogate"] for e in found[1][0] if e["kind"] == "card")
    assert (pii._luhn(card[:-1]) + int(card[-1])) % 10 == 0
    one = pii.Surrogates("k")
    assert len({one.of("ssn", f"{k:03}-00-0000") for k in range(1000)}) == 1000
    assert all(one.of("phone", f"{k:03}") != f"{k:03}" for k in range(1000))


@pytest.mark.parametrize("text, kinds", [
    ("Mr. John Smith left. John Smith's dog stayed, as Smith and John know.", "given surname given surname surname given"),
    ("Dr. J. Smith called; A and J stay, Smith goes.", "initial surname surname"),
    ("John A. Smith has a plan A. Smith and John met.", "given initial surname surname given"),
    ("Richard Roe, Joseph Doe, Jennifer Poe and Elizabeth Loe", "given surname " * 4),
    ("Mrs. Narendra Kumari saw Ludwig van Hoven at John Moe University. Kumari", "surname surname given surname given surname surname"),
    ("Mr. James met Henry O'Neil-Roe; Plain Words And Paris stay", "surname given surname"),
    ("Hans-Peter Moe's car", "given surname"),
    ("Paul Moe Says Tax Cuts Help Moe", "given surname surname")])
def test_whole_names(text, kinds):
    """People are made up for the test."""
    found = pii.replace(text, pii.Surrogates("a key"))
    assert [e["kind"] for e in found["entities"]] == kinds.split()
    new = {}
    for e in found["entities"]:
        value = text[e["start"]:e["end"]]
        assert new.setdefault(value, e["surrogate"]) == e["surrogate"] != value


def test_given_names_stand_in_one_list():
    names = [name for names in given_names.GIVEN_NAMES.values() for name in names.split()]
    assert [name for name, n in Counter(names).items() if n > 1] == []


def test_private_text_reports_collisions(spark, tmp_path, monkeypatch):
    """People are made up for the test. A mapping that gives all surnames the same surrogate must show."""
    rows = [(1, "Anna Schmidt met Robert Jones."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r["n_collisions"] for r in queries.private_text(spark, str(tmp_path)).collect()} == {0}
    whole = pii.pseudonymise
    monkeypatch.setattr(pii, "pseudonymise", lambda docs, key: whole(docs, key).withColumn(
        "private", F.struct("private.text", F.expr(
            "transform(private.entities, e -> struct(e.kind, 'X' as surrogate, e.value_hash))").alias("entities"))))
    assert {r["n_collisions"] for r in queries.private_text(spark, str(tmp_path)).collect()} == {2}


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>" * 40), (2, None, None), (3, "http://b/\r\nX: y", "<p>é</p>" * 40), (4, "c", "tiny"),
             (5, "d", "tiny"), (None, "e", "<p>é</p>" * 40), (6, "f", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(table, str(tmp_path), file_bytes=500)
    rows = warc.read_archives(files).collect()
    assert len(rows) == len(pages) and all(r["intact"] for r in rows)
    found = {r["record_id"]: r for r in rows}
    for page, _, html in pages:
        r, data = found[f"urn:page:{'' if page is None else page}"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), brute.sha(html or ""))
        assert r["refers_to"] == ("urn:page:1" if page == 3 else None) and (page == 3 or bytes(r["payload"]) == data)


def test_damaged_archive():
    one = warc.record("urn:page:1", "u", b"x" * 500, "0" * 64, None)
    assert [r["intact"] for r in warc.records(io.BytesIO(one))] == [False]  # a wrong digest
    good = warc.record("urn:page:1", "u", b"x" * 500, brute.sha("x" * 500), None)
    assert [r["intact"] for r in warc.records(io.BytesIO(good + good[:-20]))] == [True, False]


def test_urls(spark):
    urls = ["HTTPS://www.Bad.example.com/x/?utm_source=q#t", "http://bad.example.com/x", "http://bad.example.com/y", None, "no",
            "http://example.net", "https://a.example.net/en/1", "https://notexample.net/en/", "http://x.org/fr/?a"]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.example.com/x",), (None,), ("http://x.org/fr/?a",)], "url string")
    found = by_id(url_filter.filter_urls(pages, listed, rules, max_words=1).select("page_id", "access.rule", "access.verdict"))
    assert found == {0: (None, "block"), 1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: ("example.net/en/", "allow"), 7: ("net/", "block"), 8: ("org/fr/", "allow")}


def test_clashing_names_and_empty_tables(spark, docs, clashing):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    steps = [quality.clean_documents, lambda d: line_dedup.drop_frequent_lines(d, 40), simhash.drop_near_duplicates,
             lambda d: decontaminate.drop_contaminated(d, bench)]
    for step in steps:
        for table in (clashing, docs.limit(0)):
            out = step(table)
            assert out.columns == table.columns
            assert (out.count() > 0) == (table is clashing)
    assert mixing.mix_sources(clashing, into="order").columns == [*clashing.columns, "order"]
    assert mixing.mix_sources(docs.limit(0)).isEmpty() and lm_score.score_documents(docs.limit(0)).isEmpty()
    once = simhash.drop_near_duplicates(clashing).groupBy("doc_id").count()
    assert once.filter("count > 1").isEmpty()
