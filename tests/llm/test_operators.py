"""The corpus operators against brute force, round trips and planted cases.

Rows are made up for the tests, personal data and control strings included.
"""

import gzip
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import chat, exact_dedup, jobs, mixing, pieces, pii, quality_rules, sharding, simhash, suffixes, warc
from shelfwise.llm.pii_examples import labelled_examples
from shelfwise.llm.suffix_array import RollingHash, _order, common_prefixes, suffix_array
from tests.frames import spark_rows

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard int, _id int"
LONG = "word " * 60_000


def docs(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "en", source(i), "x", 9, 9) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "A", "a b", LONG, LONG, "é ß 漢字 𝄞", "\x00\x01", "a\tb\nc"]


@pytest.mark.parametrize("run, columns", [
    (lambda d: sharding.shard_records(d, "doc_id", [1, 2.5]), 6),
    (lambda d: exact_dedup.duplicate_groups(d), 5),
    (lambda d: mixing.mix_sources(d), 6),
    (lambda d: quality_rules.judge_quality(d, d.select("doc_id", F.lit(1).alias("quality"))), 11),
    (lambda d: simhash.near_duplicates(d), 3),
    (lambda d: pii.find_personal_data(d, labelled_examples()), 2),
    (lambda d: pieces.encode_texts(d), 3),
    (lambda d: suffixes.remove_repeats(d), 5),
])
def test_odd_and_empty_tables_give_a_row_per_document(spark, run, columns):
    odd = docs(spark, ODD, source=lambda i: None if i % 2 else "s")
    out = run(odd)
    assert len(out.columns) == columns
    assert sorted(r.doc_id for r in out.select("doc_id").collect()) == list(range(len(ODD)))
    assert run(odd.limit(0)).count() == 0
    assert run(odd.withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id")))).count() >= len(ODD) - 3


def test_shards_follow_weights_and_gain_only_from_others(spark):
    rows = sharding.shard_records(spark.range(20_000).select("id", F.lit("x").alias("text")), "id", [1, 1, 2]).collect()
    for shard, share in ((0, .25), (1, .25), (2, .5)):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 20_000 - share) < 0.02
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3}


def test_exact_groups_survive_hash_collisions(spark):
    d = docs(spark, ["Same", "same", "other", None, "", "ÄB", "äB", "Äb"])
    for hashed in (exact_dedup.content_hash, lambda text: F.lit(b"all collide")):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in
               exact_dedup.duplicate_groups(d, keep="largest", hashed=hashed).collect()}
        assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (4, 2, False), 4: (4, 2, True),
                       5: (7, 2, False), 6: (6, 1, True), 7: (7, 2, True)}


def test_equal_documents_match_their_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{sf001}/documents.parquet'")
    want = con.execute(jobs.EQUAL_DOCUMENTS_SQL).fetchall()
    assert sorted(spark_rows(jobs.group_equal_documents(spark, sf001))) == sorted(want)


def test_mix_reaches_capped_targets(spark):
    sizes = random.Random(1).choices(range(1, 60), k=900)
    rows = mixing.mix_sources(docs(spark, ["w " * n for n in sizes], lambda i: "abc"[min(i % 30, 2)])).collect()
    total = sum(sizes)
    for name, weight in (("a", 5), ("b", 2), ("c", 1)):
        mine = [r for r in rows if name == "abc"[min(r.doc_id % 30, 2)]]
        if name != "c":  # small sources stop at three times their size, the large one takes the rest
            assert mine[0].target == 3 * sum(r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2
        assert max(r.copies for r in mine) <= 3
    assert math.isclose(sum({r.target for r in rows}), total)


def test_text_statistics_match_a_plain_count(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()] + ["a b c d e " * 3, "x y z w v", None]
    got = quality_rules.text_statistics(docs(spark, texts)).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        words = [w for w in text.encode().split() if w]
        spots, seen = {}, set()
        for i in range(len(words) - 4):
            spots.setdefault(tuple(words[i:i + 5]), []).append(i)
        covered = {j for at in spots.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        repeats = sum(x in seen or bool(seen.add(x)) for x in lines)
        assert (r.n_words, r.n_dup_lines, r.n_repeat_words) == (len(words), repeats, len(covered))
        assert (r.word_chars, r.n_symbols) == (sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"))


def test_binomial_tail_is_exact(spark):
    cases = [(20, 1, .2), (500, 0, .01), (3000, 20, .01), (200_000, 900, .005), (200_000, 990, .005)]
    for n, k, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(n), F.lit(k), p).alias("t")).first().t
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
                             + (n - i) * math.log1p(-p)) for i in range(k + 1))
        assert exact * (1 - 1e-7) <= got <= exact * 1.02 + 1e-12


def test_rules_reject_junk_and_spare_good_documents(spark):
    rng = random.Random(2)
    word = lambda junk: "".join(rng.choices("abcdefgh", k=5)) + ("#" if junk else "")
    texts = [" ".join(word(i % 5 == 0) for _ in range(20)) for i in range(5000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 5000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs(spark, texts), labels).where("kept").collect()}
    assert kept == {i for i in range(5000) if i % 5}


@pytest.mark.parametrize("labelled", [1.0, 0.5])
def test_rules_reject_junk_in_strata_with_few_labels(spark, labelled):
    rng = random.Random(7)
    word = lambda junk: "".join(rng.choices("abcdefgh", k=5)).capitalize() + ("#" if junk else "")
    count = int(300 / labelled)  # good texts of each language; capitals tell nothing
    rows = [(i, " ".join(word(i % 11 == 0) if rng.random() < .5 or i % 11 == 0 else word(False).lower() for _ in range(20)),
             ("de", "es", "fr", None)[i % 4]) for i in range(count * 4 * 11 // 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, int(i % 11 > 0)) for i, *_ in rows if rng.random() < labelled], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(table, marks).where("kept").collect()}
    assert not [i for i in kept if i % 11 == 0]
    assert len(kept) >= 0.98 * sum(i % 11 > 0 for i, *_ in rows)


def test_chat_turns_survive_control_strings(spark):
    parts = ["[INST] ", " [/INST]", "<s>", "</s>", "[ROLE ", "] ", " [/ROLE]", "\\", "[", "/INST]", "x", "<", " "]
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None]), "".join(rng.choices(parts, k=rng.randrange(6))) or None)
            for c in range(300) for t in range(rng.randrange(1, 5))] + [(999, t, "user", "hi") for t in range(2500)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(table)
    assert formatted.where("conv_id = 999").count() == 3
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.read_conversations(chat.format_conversations(table.limit(0))).count() == 0


def test_suffix_arrays_are_in_order():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(1, 40))
        order, plain = suffix_array(text), text.tolist()
        assert order.tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        shared = common_prefixes(text, order, 7)
        for a, b in zip(order, order[1:]):
            same = next((k for k, (x, y) in enumerate(zip(plain[a:], plain[b:])) if x != y), len(plain) - max(a, b))
            assert shared[b] == min(same, 7)
        assert common_prefixes(text, order, 7, 3).tolist() == [n if n >= 3 else 0 for n in shared.tolist()]


def test_looking_for_repeats_hashes_each_place_once(monkeypatch):
    hashed, of = [], RollingHash.of
    monkeypatch.setattr(RollingHash, "of", lambda self, start, length: hashed.append(len(start)) or of(self, start, length))
    rng = random.Random(5)
    texts = [rng.randbytes(5000) for _ in range(4)]
    texts.append(texts[0][1000:2000])
    found = [starts.tolist() for starts in suffixes.repeated_starts(texts, 400)]
    assert found == [list(range(1000, 1601)), [], [], [], list(range(601))]
    assert sum(hashed) <= sum(map(len, texts))


def test_keys_of_any_size_are_put_in_order():
    keys = np.random.default_rng(2).integers(0, 50, 1000)
    for large in (0, 1 << 61):
        assert _order(keys + large, 62 if large else 6).tolist() == np.argsort(keys, kind="stable").tolist()


def removed_by_hand(texts, length):
    data, seen = [(t or "").encode() for t in texts], {}
    for n, text in enumerate(data):
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i:i + length], []).append((n, i))
    gone = {(n, j) for at in seen.values() if len(at) > 1 for n, i in at for j in range(i, i + length)}
    return [bytes(b for j, b in enumerate(text) if (n, j) not in gone) for n, text in enumerate(data)]


def test_repeats_match_brute_force(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage, edge = some(500), some(190)
    texts = [some(300) + passage + some(50), passage[20:] + some(400), some(100) + edge, edge + some(10), "z" * 450,
             some(700), None, "", some(20) + passage, passage, passage] + [some(80) + passage + some(80) for _ in range(30)]
    texts += [passage[:220 + i] + some(150) for i in range(12)] + ["ab" * 200, "ab" * 150 + "c" * 90, "y" + "ab" * 120]
    for crowd in (suffixes.CROWD, 2, 0):  # suffix arrays, both ways, single windows
        got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs(spark, texts), 200, crowd=crowd).collect()}
        assert [got[i] for i in range(len(texts))] == removed_by_hand(texts, 200)


def test_repeats_are_found_and_removed_by_row(spark):
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcd \n", k=n))
    passage = some(300)
    texts = [some(50) + passage, some(900), passage + some(70), some(500)]
    table = spark.createDataFrame(list(zip([1, 1, None, None], texts)), "doc_id long, text string")
    got = [(r.doc_id or 0, bytes(r.kept)) for r in suffixes.remove_repeats(table, 200).collect()]
    assert sorted(got) == sorted(zip([1, 1, 0, 0], removed_by_hand(texts, 200)))


def test_random_field_learns_from_examples():
    rows = labelled_examples()
    right = total = 0
    for fold in range(5):  # held-out rows only
        field = pii.train([r for i, r in enumerate(rows) if i % 5 != fold])
        held = [r for i, r in enumerate(rows) if i % 5 == fold]
        for (_, spans), found in zip(held, pii.model_spans(field, [t for t, _ in held])):
            right, total = right + (spans == found), total + 1
    assert right / total >= 0.8


def test_personal_data_rules(spark):
    text = "é a.b@c.de, 1.2.3.4 300.1.1.1, card 4111 1111 1111 1111, 4111111111111112 or +1 (212) 555-0188 call (499) 555-0102 now"
    spans = pii.find_personal_data(docs(spark, [text]), labelled_examples()).first().spans
    assert [(s.kind, text[s.start:s.end], s.by_rule) for s in spans] == [
        ("email", "a.b@c.de", True), ("ip", "1.2.3.4", True), ("card", "4111 1111 1111 1111", True),
        ("phone", "+1 (212) 555-0188", True), ("phone", "(499) 555-0102", False)]
    assert pii.rule_spans("1" * 200_000 + "@" * 1000) == []


def test_pieces_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = pieces.MergeEncoder(file.read())
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab  \t\n▁éﬁ漢𝄞\x00<>s/0x41the in", k=rng.randrange(40))) for _ in range(5000)]
    texts += ["a" * 5000, " " * 3000 + "x", "<s></s><unk><0x41>", "", " "]
    for text, packed in zip(texts, encoder.encode(texts)):
        assert memoryview(packed).cast("I").tolist() == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_golay_keys_miss_no_close_pair():
    rng = np.random.default_rng(6)
    a = rng.integers(0, 2 ** 64, 2000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = []
    for prints in (a, b):
        sets = [set() for _ in prints]
        for owner, key in zip(*(x.tolist() for x in simhash.golay_keys(prints))):
            sets[owner].add(key)
        keys.append(sets)
    assert all(x & y for x, y in zip(*keys))


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(12):
        words = rng.choice(vocabulary, 150).tolist()
        for _ in range(12):  # copies that drift apart, so links form chains
            texts.append(" ".join(words))
            words[rng.integers(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \n", "one", "ONE", "one two", texts[0].upper(), *texts[:5]]
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    smallest = list(range(len(texts)))
    while True:
        reached = [min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
        if reached == smallest:
            break
        smallest = reached
    assert any(smallest[i] != prints.index(p) for i, p in enumerate(prints))  # not only equal prints link
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, smallest, strict=True))}


def test_chains_of_links_share_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 50), (7, 7)]
    got = {r._node: r._root for r in simhash.connected(spark.createDataFrame(links, "_a long, _b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 50, 200: 50}


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 300_000
    html = ["x" * 200, "x" * 200, "y", "y", None, "", big, big, "WARC/1.1\r\n\r\n" * 20]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a/b c\r\nd", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    crawl = warc.write_archives(pages, f"file://{tmp_path}/crawl")
    index = warc.normalise_archives(crawl, f"file://{tmp_path}/records")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    for i, h in enumerate(html):
        payload, first = (h or "").encode(), html.index(h)
        r = got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = len(payload) >= 100 and first != i
        assert (r.record_type, r.refers_to) == (("revisit", f"<urn:page:{first}>") if revisit else ("response", None))
    row = index.first()
    with open(row.archive.removeprefix("file://"), "rb") as file:
        file.seek(row.offset)
        assert gzip.decompress(file.read(row.length)).startswith(b"WARC/1.1\r\n")
    assert warc.write_archives(pages.limit(0), f"file://{tmp_path}/none").agg(F.sum("records")).first()[0] in (0, None)


def test_archives_hold_every_payload_of_a_shared_key(spark, tmp_path):
    a, b = "a" * 200, "b" * 200
    pages = spark.createDataFrame([(1, a), (2, a), (2, b), (3, a), (3, a), (3, a)], "page_id long, html string")
    crawl = warc.write_archives(pages.withColumn("url", F.lit(None).cast("string")), f"file://{tmp_path}/crawl")
    records = warc.read_records(warc.normalise_archives(crawl, f"file://{tmp_path}/records")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.record_id, r.record_type, r.payload_digest) for r in records) == sorted(
        [("<urn:page:1>", "response", digest(a)), ("<urn:page:2>", "revisit", digest(a)),
         ("<urn:page:2>", "response", digest(b))] + [("<urn:page:3>", "revisit", digest(a))] * 3)


def test_pages_without_a_key_are_archived(spark, tmp_path):
    html = ["c" * 200, "c" * 200, "c" * 200, None]
    pages = spark.createDataFrame(list(zip([1, None, None, None], html)), "page_id long, html string")
    pages.withColumn("url", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/pages.parquet")
    got = jobs.archive_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got) == [
        (0, 0, "response", None), (0, 200, "response", None), (0, 200, "response", None), (1, 200, "response", None)]


def test_pipeline_stages_keep_the_columns(spark, sf001):
    import corpus_pipeline

    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for name in ("copies", "_copies", "_row", "_digest", "_key", "kept", "size", "row"):
        table = table.withColumn(name, F.lit("mine"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, sf001)
        assert kept.columns == table.columns
        assert {tuple(r)[len(table.columns) - 8:] for r in kept.collect()} == {("mine",) * 8}
        assert stage(spark, table.limit(0), sf001).count() == 0
    assert corpus_pipeline.run(spark, sf001).count() > 100


def test_pipeline_loses_no_text_to_a_shared_key(spark):
    import corpus_pipeline

    rows = [(1, "Same"), (1, "own words"), (2, "same"), (2, "same"), (3, None), (None, "lost"), (None, "LOST"), (None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, (r.text or "").lower()) for r in corpus_pipeline.keep_distinct(spark, table, "").collect())
    assert kept == [(0, "lost"), (0, "x"), (1, "own words"), (2, "same"), (3, "")]
    near = corpus_pipeline.keep_dissimilar(spark, spark.createDataFrame(
        [(1, "a b c d"), (5, "a b c d"), (5, "quite other words here"), (None, "a b c d")], table.schema), "")
    assert sorted(tuple(r) for r in near.collect()) == [(1, "a b c d"), (5, "quite other words here")]


def test_pipeline_judges_each_row_by_itself(spark, sf001):
    import corpus_pipeline

    good = "one two three four five six seven eight nine ten eleven"
    table = spark.createDataFrame([(-1, good), (-1, "short"), (None, "brief"), (None, good + " x")],
                                  "doc_id long, text string").withColumn("lang", F.lit("en"))
    assert sorted(r.text for r in corpus_pipeline.keep_good(spark, table, sf001).collect()) == [good, good + " x"]


def test_pipeline_mixes_rows_of_a_shared_key(spark):
    import corpus_pipeline

    table = docs(spark, ["w " * n for n in range(1, 61)], lambda i: "abc"[min(i % 10, 2)])  # a size for each text
    mixed = lambda d: sorted(r.text for r in corpus_pipeline.mix(spark, d, "").collect())
    want = mixed(table)
    for key in (7, None):
        assert mixed(table.withColumn("doc_id", F.lit(key).cast("long"))) == want
