"""The searches and audits of a corpus against plain Python, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from relata.llm import divergence, filter_audit, nearest

DOCUMENTS = "doc_id long, text string, lang string, source string, part string, mask int, term string, n long, digest string"


def _documents(spark, rows):
    """Columns beyond those of documents have names that the operators use themselves."""
    return spark.createDataFrame([(*row, "p", 1, "t", 2, "d") for row in rows], DOCUMENTS)


def best_by_hand(rows, queries, k):
    whole = lambda v: [math.floor(256 * x) for x in v]
    sound = {(i, tuple(whole(v))) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in sorted({i for i, _ in sound} & set(queries)):
        own = min(v for i, v in sound if i == q)
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in sound if i != q and len(v) == len(own))
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return found


@pytest.mark.parametrize("block", [nearest.BLOCK_COMPONENTS, 1_600])
def test_best_matches(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(nearest, "_BOUNDED", 100)
    rng = random.Random(1)
    vector = lambda size=1.0: [rng.gauss(0, size) for _ in range(6)]
    common, huge = vector(), [v * 1e4 for v in vector()]
    rows = [(i, common if i % 3 == 0 else vector(rng.choice([0.01, 1, 30]))) for i in range(300)]
    rows += [(300 + i, [v + i * 1e-3 for v in common]) for i in range(40)]
    rows += [(400, huge), (401, None), (402, [1.0, None, *common[2:]]), (403, [math.nan] * 6), (404, [math.inf] * 6),
             (405, [1.0, 2.0]), (410, [3.0, 1.0]), (411, []), (420, []), (None, vector()), (30, common), (30, common), (7, huge), (430, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, key string")
    got = sorted(map(tuple, nearest.best_matches(table, table.where("vec_id % 10 = 0"), 4).collect()))
    assert got == best_by_hand(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 4)
    assert nearest.best_matches(table.where("false"), table).count() == nearest.best_matches(table, table.where("false")).count() == 0


def audit_by_hand(docs, labels):
    """The filters applied one after another, for every order."""
    first, rows = {}, defaultdict(list)
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), i is not None and i > first[text])
        rows[lang or ""].append(({f for f, bad in zip("ABCDE", fails) if bad}, i in good, i in toxic))
    found, total = {}, Counter()
    for part, own in rows.items():
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                lost = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[part, name] += len(lost)
                found[part, "".join(order), step] = (
                    len(left), len(lost), sum(name in r[0] for r in own) - len(lost), sum(r[0] == {name} for r in own),
                    sum(r[1] for r in lost), sum(r[2] for r in lost))
    return {(part, order, step): (*v, total[part, order[step - 1]]) for (part, order, step), v in found.items()}


def _texts(rng):
    plain = lambda n: " ".join(f"w{rng.randint(0, 400)}" for _ in range(n))
    return [None, "", " \t", "A B C", plain(5), plain(120), plain(150), plain(900), plain(130) + " #tag", plain(110).upper(),
            "again and again " * 60, "AGAIN $ " * 90, plain(5_000)]


def test_filter_audit(spark):
    rng = random.Random(2)
    texts = _texts(rng)
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "s") for i in range(200)]
    docs += [docs[7], docs[7], docs[8], (None, texts[5], "en", "s"), (None, texts[5], "fr", "s")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 200, 2)] + [(4, 1, 1), (None, 1, 1)]
    table = filter_audit.audit_filters(_documents(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in table.collect()}
    assert got == audit_by_hand(docs, labels) and len(got) == 4 * 120 * 5
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(_documents(spark, docs[:0]), empty).count() == 0


def test_every_order_is_one_swap_away():
    orders, order = {"ABCD"}, list("ABCD")
    for level in filter_audit.swaps(4):
        order[level:level + 2] = order[level + 1], order[level]
        orders.add("".join(order))
    assert len(orders) == len([*filter_audit.swaps(4)]) + 1 == 24


def divergence_by_hand(docs, least, most):
    count, held, groups = defaultdict(Counter), Counter(), set()
    for _, text, lang, source, *_ in docs:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        held.update((lang, w) for w in set(words))
        for w in words:
            count[lang, source][w] += 1
    found = []
    for lang in {g[0] for g in groups}:
        kept = [w for (own, w), n in held.items() if own == lang and n >= least]
        sources = [s for own, s in groups if own == lang]

        def share(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        every = share(sum((count[lang, s] for s in sources), Counter()))
        shares = {s: share(count[lang, s]) for s in sources}
        for s in sources:
            lists = {
                "pair": [(-sum(abs(shares[s][w] - shares[o][w]) for w in kept), o.encode(), o) for o in sources if o != s],
                "term": [(every[w] - shares[s][w], w.encode(), w) for w in kept if count[lang, s][w] and shares[s][w] > every[w]]}
            for part, values in lists.items():
                ranked = sorted(values)[:most if part == "term" else None]
                found += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("buffered", [divergence._BUFFERED, 50])
def test_source_comparison(spark, monkeypatch, buffered):
    monkeypatch.setattr(divergence, "_BUFFERED", buffered)
    rng = random.Random(3)
    words = [a + b for a in ("ba", "Za", "é", "ß", "\U0001f600") for b in ("x", "Y", "ö", "")]
    text = lambda: rng.choice([" ", "1", "-", "\n"]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 12)))
    docs = [(i, text(), rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "ç", None])) for i in range(150)]
    docs += [(200, None, "en", "silent"), (201, "lonely", "fr", "a"), (202, None, "fr", "b"), (203, "x " * 5_000, "en", "a"), docs[3], docs[3]]
    got = divergence.compare_sources(_documents(spark, docs), 6).collect()
    assert sorted(map(tuple, got)) == divergence_by_hand(docs, 6, divergence.TERM_RANKS)
    monkeypatch.setattr(divergence.distinctive_terms, "__defaults__", (3,))
    got = divergence.compare_sources(_documents(spark, docs), 6).collect()
    assert sorted(map(tuple, got)) == divergence_by_hand(docs, 6, 3)
    assert divergence.compare_sources(_documents(spark, docs[:0])).count() == 0
