"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from relata.llm import (
    best_fit, contamination, exact_copies, language, lengths, near_copies, packing, quality, secrets, sharding,
)
from relata.llm.tokens import shared_encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, digest string, row string"
WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "en", "or", "ié", "us")]


def _texts() -> list[str | None]:
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    base = text(120)
    near = [base.replace(" ", "  ", 3), base + " end", base.upper(), " ".join(base.split()[1:])]
    return [None, "", "  \n", "one", "one", "One two", base, base, *near, text(9_000), *(text(rng.randint(1, 60)) for _ in range(25))]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond those of documents have names that the operators could use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    groups: dict[str, list] = {}
    for i, t in enumerate(_texts()):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.find_copies(docs).collect()} == want
    left = exact_copies.drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({k for k, _ in want.values()})
    assert exact_copies.drop_copies(empty).count() == exact_copies.find_copies(empty).count() == 0


@pytest.mark.parametrize("tree_grams", [near_copies.TREE_GRAMS, 200])
def test_near_copies(docs, empty, monkeypatch, tree_grams):
    monkeypatch.setattr(near_copies, "TREE_GRAMS", tree_grams)
    sets = {}
    for i, t in enumerate(_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_copies.near_copies(empty).count() == 0


def test_contamination(spark, docs, empty):
    words = _texts()[6].split()
    items = [(1, " ".join(words[20:40])), (2, "ONE, two!"), (3, None), (4, "..."), (5, " ".join(words[30:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert (got[6].n_words, got[6].n_hit, got[6].n_items, got[6].contaminated) == (120, 25, 2, True)
    assert (got[5].n_hit, got[5].n_items) == (2, 1)
    assert [got[i].n_words for i in range(4)] == [0, 0, 0, 1] and not got[0].contaminated
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.contaminated}
    cut = {r.doc_id: r.text for r in contamination.cut_passages(docs, benchmark).collect()}
    assert cut[6].split() == words[:20] + words[45:] and cut[0] is None
    assert contamination.drop_contaminated(empty, benchmark).count() == 0


def test_packing_round_trips(docs, empty):
    tokenizer = shared_encoder(vocabulary_path())._tokenizer
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(_texts())}
    parts: dict[int, list] = {}
    fill: Counter = Counter()
    for r in sorted(packing.pack(docs, 256).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id] and r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32).tobytes())
        fill[r.sequence_id] += r.length
        parts.setdefault(r.doc_id, []).extend(r.ids)
    assert parts == ids and set(list(fill.values())[:-1]) == {256}
    assert packing.pack(empty).count() == 0

    found: dict[int, dict] = {}
    for r in best_fit.pack_best_fit(docs, 256).collect():
        row, first = np.frombuffer(r.ids, np.int32), 0
        for end, doc, start in zip(r.segment_ends, r.doc_ids, r.starts, strict=True):
            found.setdefault(doc, {})[start] = row[first:end].tolist()
            assert np.frombuffer(r.positions, np.int32)[first:end].tolist() == list(range(end - first))
            first = end
    assert {d: sum((p[s] for s in sorted(p)), []) for d, p in found.items()} == ids

    sizes = [len(i) - 1 for i in ids.values()]
    for r in lengths.length_histogram(docs).collect():
        assert (r.documents, r.longer) == (sizes.count(r.length), sum(s > r.length for s in sizes))
        assert r.kept_tokens == sum(min(s, r.length) for s in sizes)
    assert lengths.length_histogram(empty).count() == 0


def test_secrets():
    # Made-up credentials: none was ever in use.
    digits, random_part = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "a1B2" * 7 + "zz"
    value, check = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, check = value // 62, digits[value % 62] + check
    text = f"é Password: 'hunter22' AKIA{'Z' * 16} token=abc {'0f' * 12} ghp_{random_part}{check} ghp_{random_part}zzzzzz"
    found = [(secrets.KINDS[k].name, text[a:b]) for a, k, b in secrets.find_spans(text)]
    assert found == [("assign", "Password: 'hunter22"), ("access", "AKIA" + "Z" * 16), ("hex", "0f" * 12),
                     ("github", f"ghp_{random_part}{check}")]
    assert secrets.find_spans("") == []


def test_redaction_keeps_the_text_around_secrets(spark):
    # Made-up credentials: none was ever in use. The first is both an assignment and a hexadecimal number.
    texts = [f"é secret={'0f' * 12} and the clean text behind it, AKIA{'Z' * 16}.", "nothing here", "", None]
    rows = secrets.redact_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {
        0: "é [assign] and the clean text behind it, [access].", 1: "nothing here", 2: "", 3: None}


def test_shards(docs, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(_texts()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[3] == shard[4] and shard[6] == shard[7] and shard[0] == shard[1]
    raw = {i: (t or "").encode() for i, t in enumerate(_texts())}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in raw.items()}
    assert sharding.assign_shards(empty).count() == 0


def test_shards_keep_groups_whole(spark):
    together = lambda rows, key: Counter(len({r.shard for r in rows if key(r.doc_id) == k}) for k in {key(r.doc_id) for r in rows})
    texts = lambda n, text: spark.range(n).selectExpr("id as doc_id", text)
    # Every row is one of a pair, and the shards are full: 400 rows in each.
    assert together(sharding.assign_shards(texts(1600, "string(id div 2) as text"), shards=4).collect(), lambda i: i // 2) == {1: 800}
    # Eight groups of a tenth of the rows each; two fit in a shard.
    large = texts(1000, "if(id < 800, concat('g', id % 8), string(id)) as text")
    rows = [r for r in sharding.assign_shards(large, shards=4).collect() if r.doc_id < 800]
    assert together(rows, lambda i: i % 8) == {1: 8}
    # A chain in no order of its ids is one group; one longer than a shard is cut at few links.
    chain = lambda n: spark.range(n - 1).selectExpr(f"id * 7 % {n} as id", f"(id + 1) * 7 % {n} as neighbour")
    shard = {r.doc_id: r.shard for r in sharding.assign_shards(texts(400, "string(id) as text"), chain(90), 4).collect()}
    assert len({shard[i] for i in range(90)}) == 1
    rows = sharding.assign_shards(texts(400, "string(id) as text"), chain(150), 4).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert set(Counter(shard.values()).values()) == {100}
    assert sum(shard[i * 7 % 150] != shard[(i + 1) * 7 % 150] for i in range(149)) < 50


def test_propagation_by_exchange(spark):
    # Two groups in which all know each other, each with one document in the other's shard; both shards are full.
    links = spark.createDataFrame([(a, b) for g in (0, 5) for b, a in combinations(range(g, g + 5), 2)], "id long, neighbour long")
    labels = spark.createDataFrame([(i, 1, int(i in (2, 5, 6, 8, 9))) for i in range(10)], "id long, rows long, shard long")
    found = {r.id: r.shard for r in sharding.propagate(links, labels, [0, 0]).collect()}
    assert found == {i: i // 5 for i in range(10)}


def test_packing_of_groups():
    # The emptiest shard first leaves no room for the last group of 2; the fullest that can take it does.
    assert sharding.pack_groups({3: 2, 2: 3}, [6, 6], True)[1] and not sharding.pack_groups({3: 2, 2: 3}, [6, 6], False)[1]
    # A group of 15 fills a shard; what is left of it goes to the other.
    assert sharding.pack_groups({15: 1}, [10, 10], True)[1:] == ([(15, 0, 0, 10, 0), (15, 0, 10, 15, 1)], [0, 5])


def test_held_out_quality_and_language(spark, docs, empty):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choices(WORDS, k=80))
    poor = lambda: " ".join(w + "&&&" for w in rng.choices(WORDS, k=80))
    rows = [(i, poor() if i % 4 == 0 else good(), "en", f"s{i % 5}") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    assert {r.doc_id for r in quality.drop_poor(table, labels).collect()} == {i for i in range(200) if i % 4}
    assert quality.drop_poor(docs, labels.where("false")).columns == docs.columns
    assert quality.drop_poor(empty, labels).count() == 0

    tongues = {"aa": ["tak", "tuk", "tik"], "bb": ["ozo", "uzu", "ezo"]}
    text = lambda lang: " ".join(rng.choices(tongues[lang], k=30))
    known = spark.createDataFrame([(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 10)], "doc_id long, text string, lang string")
    pages = [(i, f"http://{k}.example/{i}", f"<html lang={k}><p>{text(k)}</p></html>") for i, k in enumerate(["aa", "bb"] * 10)]
    pages += [(20, "http://aa.example/x", "<html></html>"), (21, None, None)]
    model = language.fit_text_model(known)
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language.identify_languages(frame, *model).collect()}
    assert [got[i] for i in range(21)] == ["aa", "bb"] * 10 + ["aa"] and got[21] in tongues


def test_hosts_learn_from_the_domain_above(spark):
    # Made-up pages: the collection and .com are English, x.example.com is German, and the last page has no text.
    texts = {"en": "the weather and the other things with them", "de": "das wetter und die anderen dinge zwischen ihnen"}
    langs, table = language.fit_text_model(spark.createDataFrame(
        [(i, texts[lang], lang) for i, lang in enumerate(texts)], "doc_id long, text string, lang string"))
    pages = [(i, f"https://h{i % 9}.com/{i}", texts["en"]) for i in range(90)]
    pages += [(i, f"https://x.example.com/{i}", texts["de"]) for i in range(100, 160)]
    pages += [(200, "https://m.x.example.com/", ""), (201, "https://new.com/", ""), (202, "http://10.0.0.1/", "")]
    found = {r.page_id: r.lang for r in language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), langs, table).collect()}
    assert found[200] == "de" and found[201] == found[202] == "en" and len(found) == len(pages)


def test_languages_without_text_or_training(spark):
    pages = spark.createDataFrame([(i, None, None) for i in range(5)], "page_id long, url string, html string")
    known = spark.createDataFrame([(1, "one text", "en"), (2, "ein Text", "de")], "doc_id long, text string, lang string")
    for docs, want in ((known, {"de", "en"}), (known.where("false"), {None})):
        found = language.identify_languages(pages, *language.fit_text_model(docs)).collect()
        assert len(found) == 5 and {r.lang for r in found} <= want
    assert language.identify_languages(pages.where("false"), *language.fit_text_model(known)).count() == 0


def test_stages_keep_columns_of_any_name(spark):
    names = "key string, copy string, poor string, task string, first string, row string"
    rows = [(i if i < 20 else None, " ".join(random.Random(i).choices(WORDS, k=30)), "en", "s", *"abcdef") for i in range(25)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {names}")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for kept in (quality.drop_poor(table, labels), near_copies.drop_near_copies(table), exact_copies.drop_copies(table),
                 contamination.drop_contaminated(table, benchmark)):
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


def test_features_of_odd_texts():
    assert np.isfinite(quality.text_features(pa.array([None, "", " ", "a" * 100_000]))).all()


def test_rows_of_nulls(spark, docs):
    odd = docs.where("doc_id > 5 and doc_id < 12").union(spark.createDataFrame([(None,) * 8] * 3 + [(None, "a b c", *[None] * 6)], SCHEMA))
    benchmark = spark.createDataFrame([(None, None), (None, "a b c")], "item_id long, text string")
    labels = spark.createDataFrame([(None, None), (None, 1), (6, 0)], "doc_id long, quality int")
    n = odd.count()
    for rows in (
        exact_copies.find_copies(odd), near_copies.near_copies(odd), contamination.find_contamination(odd, benchmark),
        secrets.find_secrets(odd), sharding.assign_shards(odd), quality.judge_quality(odd, quality.fit_text_model(odd, labels)),
    ):
        assert rows.count() == n
    # The three null texts are copies of each other, and so are two of the others.
    assert exact_copies.drop_copies(odd).count() == n - 4
    assert contamination.drop_contaminated(odd, benchmark).count() == n - 1
    assert lengths.length_histogram(odd).groupBy().sum("documents").first()[0] == n
    assert {r.doc_id for r in packing.pack(odd).collect()} == {None, *range(6, 12)}
    assert {d for r in best_fit.pack_best_fit(odd).collect() for d in r.doc_ids} == {None, *range(6, 12)}


def test_rows_without_ids_are_judged(spark):
    # Made-up texts: plain sentences, and deliberately broken ones.
    rng = random.Random(3)
    good = lambda: " ".join(rng.choices(WORDS, k=80))
    poor = lambda: " ".join(rng.choices(["@@##", "$$%%", "A1B2", "||"], k=80))
    schema = "doc_id long, text string, lang string, source string"
    known = [(i, good() if i % 2 else poor(), "en", "s") for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    table = spark.createDataFrame([*known, *[(None, f(), "en", "s") for f in (good, poor, poor, good)]], schema).repartition(3)
    kept = quality.drop_poor(table, labels)
    assert kept.columns == table.columns and kept.count() == 52 and kept.where("doc_id is null").count() == 2

    words = [f"w{i}" for i in range(100)]
    near = lambda start, end: " ".join([*(start + w for w in words), end])
    table = spark.createDataFrame([(None, near("a", "x")), (None, near("a", "y")), (None, near("b", "x")), (7, near("b", "y")),
                                   (None, near("c", "x"))], "doc_id long, text string").repartition(3)
    kept = near_copies.drop_near_copies(table).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "a"), (0, "c"), (7, "b")]


def test_pipeline(spark, tmp_path):
    rng = random.Random(7)
    text = lambda: " ".join(rng.choices(WORDS, k=150))
    poor = lambda: " ".join(w + "&&&" for w in rng.choices(WORDS, k=150))
    item = text()
    texts = {i: poor() if i % 5 == 0 else text() for i in range(100)}
    texts |= {101: texts[1].replace(" ", "  "), 102: texts[2] + " more words", 103: item + " " + text(), 104: None}
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}", i) for i, t in texts.items()],
                      "doc_id long, text string, lang string, source string, row long"),
        "labels": ([(i, int(i % 5 > 0)) for i in range(60)], "doc_id long, quality int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    # Of the two texts that differ in white space, the longer one stays.
    assert packed - {104} == {i for i in range(100) if i % 5} - {1} | {101}
