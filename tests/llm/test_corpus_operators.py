"""Corpus operators against brute-force versions on small rows. All texts are made up for the tests."""

import pathlib
import random
import re
import urllib.parse

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (components, decontamination, languages, mixing, neighbours, secrets, sharding, simhash,
                           token_counts, url_filters)

RNG = random.Random(7)
VOCABULARY = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "ion", "ou", "er")]
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(n):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "  \n ", "one", "Zürich 東京 é", "same text here again", "same text here again", "word " * 30_000]


def groups(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 299), (299, 300)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, got)) == groups([x for x in links if x[0] != x[1]])
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_words", [10_000, 60])
def test_contamination_equals_window_search(spark, max_words):
    items = [(i, sentence(n)) for i, n in enumerate((25, 12, 3, 10, 40, 0))] + [(9, None), (0, "tail item words")]
    texts = [sentence(30) for _ in range(5)] + [sentence(9) + " " + t.upper() + "! " + sentence(5) for _, t in items if t]
    texts += [" ".join(items[0][1].split()[3:14]), " ".join(items[0][1].split()[3:12])] + ODD
    found = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"),
                                               max_words=max_words, scan="scan").select("doc_id", "scan.*").collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in found:
        doc = word.findall((texts[row.doc_id] or "").lower())
        hit, met = set(), set()
        for item_id, text in items:
            item = word.findall((text or "").lower())
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(doc) - n + 1):
                if tuple(doc[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    met.add(str(item_id))
        assert (row.n_words, row.n_hit, row["items"]) == (len(doc), len(hit), sorted(met))


def test_contaminated_passages_leave_the_text(spark):
    item = sentence(20)
    texts = [f"Keep this. {item}, and that.", item, "clean text", None]
    kept = decontamination.remove_contamination(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"),
                                                max_coverage=0.9)
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        0: ("Keep this. , and that.", 22), 2: ("clean text", 10), 3: (None, 0)}


def test_language_of_held_out_texts(spark):
    kinds = {"xx": ["shka", "ovo", "prin", "zdra"], "yy": ["leau", "tion", "que", "ment"]}
    rows = [(i, " ".join("".join(RNG.choices(kinds[k], k=2)) for _ in range(20)), k, "s", 0) for i, k in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, DOCS)
    model = languages.fit_languages(docs.where("doc_id < 80"))
    found = languages.identify(docs.where("doc_id >= 80"), model).collect()
    assert all(r.language.lang == r.lang and not r.language.rejected for r in found)
    odd = languages.identify(documents(spark, [None, "", "12 !?", "Το γρήγορο καφέ αλεπού πηδάει πάνω από τον σκύλο " * 9]), model).collect()
    assert [r.language.lang for r in odd[:3]] == ["und"] * 3 and all(r.language.rejected for r in odd)
    nothing = languages.fit_languages(docs.where("false"))
    assert languages.identify(docs.limit(1), nothing).first().language.lang == "und"


def test_no_language_is_left_out_when_there_are_many(spark, monkeypatch):
    monkeypatch.setattr(languages, "BROADCAST_LANGUAGES", 2)
    limits = []
    monkeypatch.setattr(type(spark.range(1)), "limit", lambda self, n: limits.append(n))
    docs = spark.createDataFrame([(i, sentence(9), f"l{i % 5}", "s", 0) for i in range(20)], DOCS)
    assert set(languages.fit_languages(docs).languages) == {f"l{i}" for i in range(5)} and not limits


def test_entries_hold_from_addition_to_removal(spark):
    entries = spark.createDataFrame(
        [("a", "bad.org", "block", "add", 10), ("a", "bad.org", "block", "remove", 20), ("b", "ok.bad.org", "allow", "add", 12),
         ("a", "late.net", "block", "add", 30), (None, None, "block", "add", 1)],
        "list string, domain string, action string, change string, changed_at int")
    rows = [("http://www.BAD.org/x", 9), ("http://www.bad.org/x", 10), ("http://bad.org", 19), ("http://bad.org", 20),
            ("https://ok.bad.org/", 11), ("https://ok.bad.org/", 12), ("http://late.net.", 99), (None, 15), ("no url", 15), ("http://bad.org", None)]
    captures = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, url string, fetched_at int")
    found = {r.n: r.listed.blocked for r in url_filters.filter_captures(captures, entries).collect()}
    assert [found[i] for i in range(len(rows))] == [False, True, True, False, True, False, True, False, False, False]
    assert url_filters.filter_captures(captures, entries.where("false")).where("listed.blocked").count() == 0


def test_hosts_of_urls_with_unusual_characters(spark):
    want = {"http://bad.org/a|b": "bad.org", "http://bad.org/a b?q={x}&r=100%": "bad.org", "http://my_shop.Bad.org/": "my_shop.bad.org",
            "https://bücher.bad.org:8080?x": "bücher.bad.org", "http://me:p@ss@bad.org:80/@x": "bad.org", "//bad.org#a": "bad.org",
            "http://[2001:DB8::1]:80/": "[2001:db8::1]", " http://bad.org. ": "bad.org", "http://me:1@bad .org/": None, "http:///x": None,
            "mailto:me@bad.org": None, "bad.org/x": None}
    rows = spark.createDataFrame([(x,) for x in want], "url string")
    assert {r.url: r.host for r in rows.select("url", url_filters.host_of(rows.url).alias("host")).collect()} == want
    entries = spark.createDataFrame([("a", "bad.org", "block", "add", 1)], "list string, domain string, action string, change string, changed_at int")
    found = url_filters.filter_captures(rows.selectExpr("url", "2 AS fetched_at"), entries).where("listed.blocked").collect()
    assert {r.url for r in found} == {url for url, host in want.items() if host and host.endswith("bad.org")}


def test_golay_keys_reach_three_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(p.view(np.int64))))) for p in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


@pytest.mark.parametrize("max_run", [1 << 16, 40])
def test_fingerprint_links_equal_brute_force(spark, max_run):
    rng = np.random.default_rng(5)
    prints = np.repeat(rng.integers(0, 2**64, 4, dtype=np.uint64), 60)
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    got = groups(map(tuple, simhash.link_fingerprints(rows, max_run=max_run).collect()))
    values = prints.view(np.int64).tolist()
    want = groups([(a, b) for i, a in enumerate(values) for b in values[:i] if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 3])
    assert got == want


def test_fingerprints_and_groups_of_odd_texts(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, ODD)).collect()}
    assert rows[0].print == rows[1].print == rows[2].print == 0 and rows[2].component_id == 0
    assert rows[3].print & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one", 42)
    assert rows[6].component_id == 5
    kept = simhash.drop_near_duplicates(documents(spark, ODD).unionAll(documents(spark, ODD))).collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4, 5, 7]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_shards_are_a_permutation_in_equal_parts(spark):
    texts = [sentence(5) for _ in range(101)] + ODD
    docs = documents(spark, texts).selectExpr("*", "1 AS bucket", "2 AS ahead", "3 AS position", "4 AS row", "5 AS _bucket", "6 AS _total")
    one, two = ([tuple(r) for r in sharding.shuffle_into_shards(docs.repartition(n), 7, bucket_bytes=900)
                 .select("shard", "slot", "doc_id").orderBy("shard", "slot").collect()] for n in (1, 5))
    assert one == two and sorted(r[2] for r in one) == list(range(len(texts)))
    sizes = [[slot for shard, slot, _ in one if shard == s] for s in range(7)]
    assert all(x == list(range(len(x))) for x in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.shuffle_into_shards(documents(spark, []), 7).count() == 0


def test_shards_are_written_and_read_back(spark, tmp_path):
    docs = documents(spark, [sentence(5) for _ in range(200)] + ODD)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path))
    want = sharding.shuffle_into_shards(docs, 40).select("doc_id", "shard", "slot")
    assert sorted(found.select("doc_id", "shard", "slot").collect()) == sorted(want.collect())
    files = sorted(found.inputFiles())
    assert {re.search(r"/shard=(\d+)/", f)[1] for f in files} == set(map(str, range(40)))
    slots = [r.slot for f in files if "/shard=7/" in f for r in spark.read.parquet(f).collect()]
    assert slots == list(range(len(slots))) and len(slots) in (5, 6)


def test_totals_follow_changes_and_repeated_commits(spark, tmp_path):
    image = "struct<source: string, lang: string, tokenizer: string, tokens: bigint>"
    schema = f"before {image}, after {image}"
    first = [(None, ("a", "en", "1", 5)), (None, ("a", "en", "1", 7)), (None, (None, None, "1", None)), (None, None)]
    second = [(("a", "en", "1", 5), None), (("a", "en", "1", 7), ("a", "en", "2", 9))]
    for number, batch in ((1, first), (2, second), (2, second)):
        token_counts.commit_batch(spark.createDataFrame(batch, schema), str(tmp_path / "totals"), number)
    got = {tuple(r) for r in token_counts.token_totals(spark, str(tmp_path / "totals")).collect()}
    assert got == {("a", "en", "2", 1, 9), (None, None, "1", 1, 0)}


def test_many_groups_are_committed_by_several_tasks(spark, tmp_path):
    image = "struct<source: string, lang: string, tokenizer: string, tokens: bigint>"
    changes = spark.createDataFrame([(None, (f"host{i}", "en", "1", i)) for i in range(300)], f"before {image}, after {image}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_counts.commit_batch(changes, str(tmp_path), 1)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list(tmp_path.glob("batch=1/*.parquet"))) > 1
    assert token_counts.token_totals(spark, str(tmp_path)).count() == 300


def test_secret_spans_equal_regular_expressions():
    rules = [(re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 6),
             (re.compile("AKIA([A-Z0-9]+)"), 16), (re.compile("([0-9a-f]+)"), 24)]
    scanner = secrets.SecretScanner()
    pieces = ["token", "Secret", "password", "=", ": ", "'", " ", "é", "abc", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "zz", "api_key", ":", "日"]
    for _ in range(3000):
        text = "".join(RNG.choices(pieces, k=RNG.randint(0, 14)))
        want = sorted((m.start(), m.end(), i) for i, (rule, least) in enumerate(rules) for m in rule.finditer(text) if len(m[1]) >= least)
        assert scanner.spans(text.encode()) == want, text


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16))
    vectors[1:4] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table.where("vec_id % 100 = 0"), table, 10, block_rows=400).collect()
    hits = 0
    for query in range(0, 1500, 100):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        hits += len(set(got) & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
        assert len(got) == 10 and (query or got[:3] == [1, 2, 3])
    assert hits >= 0.9 * 150 and len(found) == 150


def test_vectors_are_searched_among_those_of_their_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 4.0]), (12, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table.where("vec_id IN (0, 5, 10, 12)"), table, 1).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(0, 1, 1.0), (5, 4, 1.0), (10, 11, 1.0)}


def test_neighbours_of_a_pass_are_stored_before_the_next(spark, monkeypatch, capsys):
    table = spark.createDataFrame([(i, [float(i * i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    whole = neighbours.nearest_neighbours(table, table, 3).collect()
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 15)
    found = neighbours.nearest_neighbours(table, table, 3)
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 120
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_mix_meets_targets_and_follows_the_schedule(spark):
    texts = [sentence(RNG.randint(1, 20)) for _ in range(600)] + ODD[:3]
    sources = [RNG.choice(["a", "a", "a", "b", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    schedule = mixing.ranked_schedule(docs)
    rows = mixing.training_positions(docs, schedule).collect()
    assert len(rows) == len(texts)
    total = sum(r.mix.size for r in rows)
    for source in ("a", "b", None):
        own = [r.mix for r in rows if r.source == source]
        assert abs(sum(m.size * len(m.positions) for m in own) - own[0].target) <= 20
        assert own[0].target <= 3 * sum(m.size for m in own) + 1e-6
    assert abs(sum({r.source: r.mix.target for r in rows}.values()) - total) < 1e-6
    early = [p < 0.5 for r in rows if r.source == "a" for p in r.mix.positions]
    assert 0.55 < np.mean(early) < 0.7  # the weight falls from 1.5 to 0.5: five eighths come in the first half
    assert mixing.mixed_order(docs, schedule).columns == docs.columns


def test_number_signs_are_no_letters(spark):
    model = languages.fit_languages(documents(spark, [sentence(20) for _ in range(30)]))
    found = languages.identify(documents(spark, ["²", "½ ①", "² " + sentence(20)]), model).collect()
    assert [r.language.lang for r in found] == ["und", "und", "en"]


def test_queries_with_one_id_have_their_own_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (0, [50.0, 1.0]), (1, [1.0, 1.0]), (2, [51.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table.where("vec_id = 0"), table, 2, share=1.0).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_different_texts_with_one_id_both_stay(spark):
    a, b = sentence(40), sentence(40)
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a)], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted([a, b])


def test_unknown_changes_leave_entries_in_force(spark):
    entries = spark.createDataFrame([("a", "bad.org", "block", "add", 1), ("a", "bad.org", "block", None, 2), ("a", "bad.org", "block", "note", 3)],
                                    "list string, domain string, action string, change string, changed_at int")
    captures = spark.createDataFrame([("http://bad.org/", 5, "x")], "url string, fetched_at int, _host string")
    found = url_filters.filter_captures(captures, entries).first()
    assert found.listed.blocked and found._host == "x"


def test_totals_before_the_first_commit(spark, tmp_path):
    assert token_counts.token_totals(spark, str(tmp_path / "none")).count() == 0


def test_extra_columns_may_have_any_name(spark):
    names = ["target", "start", "share", "source_size", "pieces", "position", "row", "_order", "_size", "_kept", "id", "digest", "print", "_bucket", "column0"]
    docs = documents(spark, [sentence(9) for _ in range(20)]).selectExpr("*", *[f"{i} AS {name}" for i, name in enumerate(names)])
    for found in (mixing.mixed_order(docs, mixing.ranked_schedule(docs)), simhash.drop_near_duplicates(docs)):
        assert found.columns == docs.columns and all(tuple(r)[5:] == tuple(range(len(names))) for r in found.collect())


def test_shards_follow_the_stored_order(spark, tmp_path):
    docs = spark.range(1003).selectExpr("id AS doc_id", "concat('text ', id % 50) AS text", "'x' AS stretch", "id AS start", "'f' AS file")
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "docs"))
    read = spark.read.parquet(str(tmp_path / "docs"))
    sharded = sharding.shuffle_into_shards(read, 10, keep_order=True, bucket_bytes=500)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    found = {}
    for r in sorted(sharded.collect(), key=lambda r: (r.shard, r.slot)):
        assert r.slot == len(found.setdefault(r.shard, []))
        found[r.shard].append(r.doc_id)
    ends = [i * 1003 // 10 for i in range(11)]
    assert [sorted(found[i]) for i in range(10)] == [list(range(a, b)) for a, b in zip(ends, ends[1:])]
    assert all(ids != sorted(ids) for ids in found.values())
    assert sharding.shuffle_into_shards(read.where("false"), 10, keep_order=True).count() == 0


def test_early_shards_of_the_pipeline_follow_the_early_weights(spark, tmp_path):
    """The first source's weight falls during training and the second one's rises."""
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(4000)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    stages["mixing"](spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    sharded = stages["sharding"](spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    part = {r.shard: r.part for r in sharded.groupBy("shard").agg(F.avg((F.col("source") == "a").cast("int")).alias("part")).collect()}
    assert len(part) == 40 and sum(part[i] for i in range(10)) / 10 > 0.45 and sum(part[i] for i in range(30, 40)) / 10 < 0.25


def test_places_number_all_readings_in_training_order(spark):
    from tidewater.llm import mixing

    docs = spark.range(60).selectExpr("id AS doc_id", "IF(id % 5 = 0, 'a', 'b') AS source", "repeat('w ', CAST(1 + id % 7 AS INT)) AS text")
    placed = mixing.training_positions(docs, mixing.ranked_schedule(docs)).select("doc_id", "mix")
    found = mixing.reading_places(placed, "doc_id").collect()
    assert len(found) == 60 and all(len(r.places) == len(r.mix.positions) for r in found)
    readings = sorted((q, r.doc_id) for r in found for q in r.mix.positions)
    numbered = sorted((place, r.doc_id) for r in found for place in r.places)
    assert numbered == [(i, doc_id) for i, (_, doc_id) in enumerate(readings, 1)]
