"""Text operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for the tests. ``ODD`` has the awkward rows: null id,
null and empty text, a repeated row, an id with two texts, long runs.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import decontaminate, language, mixing, simhash, suffixes, syncmers, tokens, toxicity, warc
from quoteflow.llm.common import prepare
from quoteflow.llm.components import connected_components
from quoteflow.session import scratch_path

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=RNG.randint(2, 9))) for _ in range(800)]


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + ("." if rng.random() < 0.12 else "") for _ in range(words))


BASE = [prose(20 + 17 * i, i) for i in range(14)]
ODD = [
    *[(i, t, "en" if i % 2 else "xx", f"s{i % 3}", i) for i, t in enumerate(BASE)],
    (20, BASE[9], "en", "s0", 1),
    (21, BASE[9][:400] + " zebra " + BASE[9][400:], "en", None, 1),
    (22, BASE[3] + " " + BASE[10][100:700] + " " + BASE[4], None, "s1", 1),
    (23, "ab " * 400, "en", "s1", 1),
    (23, "another text under the same id", "en", "s1", 1),
    (24, None, "en", "s2", None),
    (25, "", None, None, None),
    (26, " \n\t ", "en", "s2", 3),
    (27, "Ünïcödé 漢字 text 12", "en", "s2", 3),
    (None, BASE[5], "en", "s2", 3),
    (30, BASE[6], "en", "s2", 3),
    (30, BASE[6], "en", "s2", 3),
]
# Columns named as the operators' own must do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, size long"


@pytest.fixture(scope="module")
def docs(spark):
    prepare(spark)
    return spark.createDataFrame(ODD, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return prepare(spark).createDataFrame([], SCHEMA)


def document_order(rows):
    """Distinct (id, text) in the library's order: null last, then the text's digest."""
    from pyspark.sql import SparkSession

    frame = SparkSession.active().createDataFrame(sorted(set(rows), key=str), "id long, text string")
    return [(r.id, r.text) for r in frame.orderBy(F.col("id").asc_nulls_last(), F.xxhash64("text")).collect()]


def test_removed_bytes_equal_a_set_of_all_strings(docs, empty):
    seen, want = set(), {}
    for i, text in document_order([r[:2] for r in ODD]):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(data[at : at + 100])
        want[i, hashlib.md5(data).hexdigest()] = bytes(b for b, c in zip(data, covered) if not c)
    out = suffixes.remove_repeated_bytes(docs)
    texts = docs.select(F.col("doc_id").alias("i"), F.xxhash64("text").alias("k"), F.coalesce("text", F.lit("")).alias("text"))
    joined = out.join(texts.distinct(), F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")))
    rows = joined.select("doc_id", "text", "kept").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert bytes(r.kept) == want[r.doc_id, hashlib.md5(r.text.encode()).hexdigest()]
    assert suffixes.remove_repeated_bytes(empty).count() == 0


def test_equal_windows_on_repetitive_bytes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3):
        data = rng.integers(97, 97 + letters, 1500).astype(np.uint8)
        data[700:1100] = data[100:500]
        at = np.arange(len(data) - 99)
        strings: dict[bytes, int] = {}
        want = [strings.setdefault(data[i : i + 100].tobytes(), len(strings)) for i in at]
        assert len(set(zip(want, suffixes.equal_windows(data, at, 100).tolist()))) == len(strings)


def test_simhash_groups_equal_all_pairs(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    ids: dict[int, list] = {}
    for r in rows:
        ids.setdefault(group[r.fingerprint & (1 << 64) - 1], []).append(r.doc_id)
    for r in rows:
        known = [i for i in ids[group[r.fingerprint & (1 << 64) - 1]] if i is not None]
        assert r.component_id == min(known)
    assert {r.fingerprint for r in rows if r.doc_id in (24, 25, 26)} == {0}
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert 20 not in kept and 9 in kept and kept.count(30) == 0 and None not in kept and 24 in kept
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_search_finds_every_pair_within_the_distance(spark):
    rng = np.random.default_rng(1)
    some = rng.integers(0, 1 << 63, 300)
    near = [int(x) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for x in some]
    values = sorted({*some.tolist(), *near})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 4}
    frame = prepare(spark).createDataFrame([(v,) for v in values], "fingerprint long")
    for parts in (2, 3):
        assert {(r.a, r.b) for r in simhash.near_pairs(frame, 4, parts).collect()} == want


def test_the_search_for_near_fingerprints_broadcasts_no_probes(spark):
    path = scratch_path(spark, "few-fingerprints")
    spark.range(2000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    pairs = simhash.near_pairs(spark.read.parquet(path), distance=4, parts=2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(300, 300), (400, 401), (401, 400)]
    found = connected_components(prepare(spark).createDataFrame(edges, "a long, b long")).collect()
    labels = {r.node: r.component for r in found}
    assert len({labels[i] for i in range(201)}) == 1 and labels[400] == labels[401] != labels[0] and 300 not in labels


def test_benchmark_windows_equal_a_plain_search(spark, docs, empty):
    items = [("b1", BASE[10][120:420]), ("b2", "漢字 TEXT"), ("b3", BASE[2]), ("b4", None), ("b5", "!!"), (None, "zebra"), ("b1", "never there at all")]
    table = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))

    def expected(text):
        have, hit, found = words(text), set(), set()
        for name, item in items:
            w = words(item)
            for size in [min(10, len(w))] if w else []:
                for i in range(len(w) - size + 1):
                    for at in range(len(have) - size + 1):
                        if have[at : at + size] == w[i : i + size]:
                            hit |= set(range(at, at + size))
                            found |= {name} - {None}
        return len(have), len(hit), sorted(found)

    out = decontaminate.find_benchmark_text(docs, table)
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in out.collect())
    assert got == sorted((str(r[0]), *expected(r[1])) for r in ODD)
    assert decontaminate.find_benchmark_text(empty, table).count() == 0
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.find_benchmark_text(docs, none).where("n_hit > 0").count() == 0


def test_mix_meets_its_targets_and_repeats(spark, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 30), "en", rng.choice(["a"] * 6 + ["b", "c", None]), 1) for i in range(3000)]
    many = prepare(spark).createDataFrame(rows, SCHEMA)
    mix = mixing.sample_mix(many).join(many.select("doc_id", "source"), "doc_id").collect()
    assert len(mix) == 3000 and max(r.copies for r in mix) <= 3
    total = sum(r.size for r in mix)
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
        assert own[0].target <= 3 * sum(r.size for r in own) + 1e-6
    assert sum({r.source: r.target for r in mix}.values()) == pytest.approx(total)
    again = {r.doc_id: r.copies for r in mixing.sample_mix(many.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in mix}
    repeated = mixing.repeat_documents(many, mixing.sample_mix(many))
    assert repeated.columns == many.columns and repeated.count() == sum(r.copies for r in mix)
    assert mixing.sample_mix(empty).count() == 0


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "one two", "en", "a", 3 if i % 2 else 1) for i in range(4000)]
    many = prepare(spark).createDataFrame(rows, SCHEMA)
    mix = mixing.sample_mix(many, preference_col="size", share=0.5).collect()
    odd, even = (sum(r.copies for r in mix if r.doc_id % 2 == k) for k in (1, 0))
    assert 2.5 < odd / even < 3.5


def test_token_files_give_back_every_id(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    folder = scratch_path(spark, "tokens-test")
    tokens.write_tokens(docs, folder, path, end_id=2, by_word=True)
    got = sorted(tokens.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    want = [[*plain.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in ODD]
    assert sorted(list(r.ids) for r in got) == sorted(want)
    ids = [None if r.id is None else int(r.id) for r in got]
    assert ids == sorted((r[0] for r in ODD), key=lambda i: (i is None, i))
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    assert tokens.token_summary(empty, path, 2, by_word=True).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 24, 31])
def test_packing_is_exact(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = tokens.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (tokens.unpack(data, bits, 1001) == ids).all()


def test_languages_are_told_apart(spark, docs, empty):
    rows = [(i, " ".join(random.Random(i).choices(VOCABULARY[: 400] if i % 2 else VOCABULARY[400:], k=30)), "ab"[i % 2], "s", 1) for i in range(200)]
    many = prepare(spark).createDataFrame(rows, SCHEMA)
    model = language.train_languages(many.where("doc_id < 150"))
    found = language.predict_languages(many, model).collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert odd[24] == odd[25] == odd[26] == "und" != odd[27]
    # Numbers that aren't digits hold no letter; vowel signs don't cut a word.
    signs = prepare(spark).createDataFrame([(0, "½ ² Ⅷ ③ _ 12"), (1, "ª")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.predict_languages(signs, model).collect()} == {0: True, 1: False}
    assert language.LETTERS.findall("हिन्दी, naïve x2y") == ["हिन्दी", "naïve", "x", "y"]
    none = language.predict_languages(docs, language.train_languages(empty))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_altered_insults_are_found(spark, docs, empty):
    # Invented words stand for insults.
    insults = ["grublok", "snerfty", "blorvax"]
    rows = [(i, prose(40, 900 + i) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + prose(9, i), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_toxicity(prepare(spark).createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = ["you grublok", "you gru-blok!", "a SNERFTY thing", "so blorxvax", prose(60, 5000), prose(200, 5001), "", None]
    frame = spark.createDataFrame(list(enumerate(tests)), "id int, text string")
    scores = {r.id: r.s for r in frame.select("id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()}
    assert all(scores[i] >= toxicity.TOXIC for i in range(4)) and all(scores[i] < toxicity.TOXIC for i in range(4, 8))
    one_label = toxicity.train_toxicity(docs.select("text", F.lit(0).alias("toxic")))
    assert docs.where(toxicity.toxicity_score(one_label, F.col("text")) >= toxicity.TOXIC).count() == 0


def test_insults_are_learned_despite_wrong_labels_and_found_letter_by_letter(spark):
    # Invented words stand for insults; each also stands in a text that is wrongly labelled clean.
    insults = ["grublok", "snerfty", "blorvax"]
    rows = [(prose(40, 900 + i) + (f" {insults[i % 3]} " if i % 4 == 0 else " ") + prose(9, i), int(i % 4 == 0 and i > 8)) for i in range(400)]
    model = toxicity.train_toxicity(prepare(spark).createDataFrame(rows, "text string, toxic int"))
    tests = ["you grublok", "a snerfty thing", "so blorvax", "you g r u b l o k !", prose(60, 5000), prose(200, 5001)]
    frame = spark.createDataFrame(list(enumerate(tests)), "id int, text string")
    scores = {r.id: r.s for r in frame.select("id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()}
    assert [scores[i] >= toxicity.TOXIC for i in range(6)] == [True] * 4 + [False] * 2


def test_fingerprints_follow_shared_text():
    def near(a, b):
        return syncmers.likeness(*[syncmers.fingerprint_bytes(t.encode()) for t in (a, b)])

    a, b = prose(600, 1), prose(600, 2)
    assert near(a, a) == 1 and near("", "") == 1 and near("", a) == 0 and near("hi", "hi") == 1
    assert near(a, b) < 0.05 and near(a, a[:900] + " new " + a[900:]) > 0.8
    shares = []
    for seed in range(20):
        c = prose(600, 100 + seed)
        shares.append(near(a, a[:1500] + c[:1500]) - 1500 / (len(a) + 1500))
    assert abs(np.mean(shares)) < 0.1 and near(a, c) < 0.05


def test_fingerprints_of_long_texts_keep_every_syncmer():
    text = prose(20_000, 7)
    found = syncmers.fingerprint_bytes(text.encode())
    at, hashes = syncmers.closed_syncmers(np.frombuffer(text.encode(), np.uint8))
    places, short = syncmers.anchors(found)
    assert isinstance(found, str) and len(at) > 10_000
    assert (places == at).all() and (short == hashes >> np.uint64(16)).all()
    edited = text[:60_000] + prose(10, 8) + text[60_060:]
    assert 0.99 < syncmers.likeness(found, syncmers.fingerprint_bytes(edited.encode())) < 1
    assert syncmers.likeness(found, syncmers.fingerprint_bytes((text + text).encode())) < 0.51


def test_archives_round_trip_plain_and_compressed(spark):
    pages = [(1, "http://a", "<p>one</p>\r\n\r\n"), (2, "http://b\n", "<p>one</p>\r\n\r\n"), (3, None, None), (4, "http://d", ""), (None, "http://e", "é" * 3000)]
    frame = prepare(spark).createDataFrame(pages, "page_id long, url string, html string")
    for level in (0, 3):
        folder = scratch_path(spark, "archive-test")
        warc.archive_pages(frame, folder, level=level)
        read = spark.read.format("warc").option("path", folder).load()
        rows = {r.record_id: r for r in read.collect()}
        assert len(rows) == 5
        assert bytes(rows["<urn:page:2>"].payload).decode() == pages[1][2]
        first = rows["<urn:page:1>"]
        assert (first.record_type, first.refers_to, first.payload, first.payload_bytes) == ("revisit", "<urn:page:2>", None, 14)
        assert rows["<urn:page:3>"].refers_to == "<urn:page:4>"
        assert [r.record_id for r in read.where("record_type = 'revisit'").select("record_id").orderBy("record_id").collect()] == ["<urn:page:1>", "<urn:page:3>"]
        assert read.where("record_type = 'nothing'").count() == 0
    folder = scratch_path(spark, "archive-empty")
    warc.archive_pages(frame.limit(0), folder)
    assert spark.read.format("warc").option("path", folder).load().count() == 0


def test_checksum_of_ids_is_that_of_little_endian_words(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = tokens.token_summary(docs.where("doc_id IN (24, 25)"), path, 2, by_word=True).collect()
    assert {r.ids_crc32 for r in rows} == {zlib.crc32(b"\x02\0\0\0")}
