"""Filter audit, ranked search and repeated passages against plain versions.  All texts here are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from autotrove.llm import filter_audit, lexical_search, repeated_passages
from autotrove.llm.suffix_arrays import LARGEST, common_prefixes, suffix_array

DOCS = "doc_id long, text string, lang string, id string, n long"


def prose(seed, words, letters="abcdef"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(words))


def documents():
    """Copies, near copies, shared passages, very long, empty and null texts, and signs beyond ASCII."""
    base, passage = prose(1, 260), prose(2, 30)
    texts = [base, base, base.replace(" a ", " x ", 3), prose(3, 40) + passage + prose(4, 250), passage, None, "", "  \n ",
             "ABC " * 220, "Größe ★ 7% " + prose(5, 210), prose(6, 30) + " " + passage, "a" * 3000, "a" * 70 + "b", passage[:50],
             prose(7, 9000), prose(7, 9000)[20_000:], "nul\0" * 40, "nul\0" * 39, None]
    langs = ["en", "de", None, "", "en"]
    return [(i * 7 % 101, t, langs[i % 5]) for i, t in enumerate(texts)]


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t, lang in rows], DOCS).repartition(5)


def test_filter_audit_counts_every_order(spark):
    rows = documents()
    marks = {rows[0][0]: (1, 0), rows[1][0]: (1, 1), rows[4][0]: (0, 1), rows[5][0]: (None, None), rows[8][0]: (1, None)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(rows[0][0], 0, 0)], "doc_id long, quality int, toxic int")
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    expected, all_orders = defaultdict(Counter), Counter()
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < i}
        good, toxic = marks.get(i, (0, 0))
        for order in itertools.permutations("ABCDE"):
            present = True
            for step, name in enumerate(order, 1):
                counts = expected[lang or "", "".join(order), step]
                removed = present and fails[name]
                counts["redundant"] += fails[name] and not present
                present = present and not fails[name]
                counts.update(kept=present, removed=removed, unique_fails=fails[name] and sum(fails.values()) == 1,
                              good_lost=removed and good == 1, toxic_lost=removed and toxic == 1)
                all_orders[lang or "", name] += removed
    found = filter_audit.filter_audit(table(spark, rows), labels).collect()
    assert len(found) == len(expected) == 3 * 600
    for row in found:
        counts = expected[row.part, row.filter_order, row.step]
        assert {n: row[n] for n in filter_audit.OUTCOMES} == {n: counts[n] for n in filter_audit.OUTCOMES}
        assert row.shapley == all_orders[row.part, row.filter_order[row.step - 1]]
    assert filter_audit.filter_audit(table(spark, []), labels).count() == 0


def test_packed_outcomes_do_not_overflow():
    many = 1 << 40
    sums = filter_audit.unpacked(many * filter_audit.packed_outcomes(31, True, False) + 3 * filter_audit.packed_outcomes(0, False, False))
    assert sums[:, 0, filter_audit.OUTCOMES.index("removed")].tolist() == [many] * 120
    assert sums[:, -1, filter_audit.OUTCOMES.index("kept")].tolist() == [3] * 120


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    rows = documents() + [(1000 + i, prose(i % 40, 5 + i % 30), "en") for i in range(300)]
    queries = [(1, "a b cd"), (2, None), (3, "not-there"), (4, prose(2, 12)), (5, "GRÖSSE größe 7 a a a"), (6, ""), (7, prose(9, 60))]

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {i: Counter(terms(t)) for i, t, _ in rows}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holding = Counter(w for c in counts.values() for w in c)
    expected = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 10 + 90 * sizes[i] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(terms(text)) if c[w])
            if score > 0:
                scores.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.ranked_search(table(spark, rows), asked)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == expected
    assert lexical_search.ranked_search(table(spark, []), asked).count() == 0
    assert lexical_search.ranked_search(table(spark, rows), asked.limit(0)).count() == 0


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\0a", bytes(range(256))])
def test_suffix_arrays_and_common_prefixes(letters):
    rng = random.Random(len(letters))
    for n in (1, 3, 9, 64, 200):
        text = bytes(rng.choice(letters) for _ in range(n))
        text += text[n // 3:] + text[:n // 2]
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = [0]
        for a, b in itertools.pairwise(order):
            shared.append(next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b)))
        assert common_prefixes(data, np.array(order)).tolist() == shared
    with pytest.raises(ValueError):
        suffix_array(np.zeros(LARGEST + 1, np.uint8))


def plain_cut(rows):
    first = {}
    for i, text, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p:p + 50]] = min(first.get(data[p:p + 50], i), i)
    expected = {}
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        expected[i] = len(data), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()
    return expected


def cut(docs):
    return {r.id: (r.n_bytes, [(s.start, s.end) for s in r.removed], hashlib.sha256(r.kept).hexdigest())
            for r in repeated_passages.without_repeated_passages(docs).collect()}


def test_passages_around_hot_anchors(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_DOCUMENTS", 2)
    rows = documents() + [(200 + i, prose(100 + i, 20) + prose(2, 30)[i:90] + prose(200 + i, 20), "en") for i in range(12)]
    assert cut(table(spark, rows)) == plain_cut(rows)


def test_repeated_passages_equal_a_search_for_every_string(spark):
    rows = documents()
    assert cut(table(spark, rows)) == plain_cut(rows)
    unnamed = repeated_passages.without_repeated_passages(table(spark, [(None, rows[0][1], "en"), *rows[:2]]))
    assert unnamed.where("id IS NULL").first().removed == []
    assert repeated_passages.without_repeated_passages(table(spark, [])).count() == 0


def test_texts_are_shuffled_once_and_compressed(spark):
    packed = next(repeated_passages._packed(iter([pa.record_batch(
        [pa.array([1, 2, 3]), pa.array([prose(1, 400).encode(), b"", b"x"], pa.binary())], ["id", "text"])])))
    assert packed.column("packed").nbytes < 0.7 * len(prose(1, 400))
    parts = list(repeated_passages._unpacked(packed, 100))
    assert [t.as_py() for p in parts for t in p.column("text")] == [prose(1, 400).encode(), b"", b"x"]
    found = repeated_passages.without_repeated_passages(table(spark, documents()))
    found.collect()
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_rows_of_pieces_are_short_and_follow_their_document():
    texts = [prose(i, 300).encode() for i in range(6)]
    pieces = next(repeated_passages._pieces_by_task(iter([pa.record_batch(
        [pa.array([5, 3, 9, 1, 7, 2]), pa.array(texts, pa.binary())], ["id", "text"])])))
    assert pieces.column("anchor").type == pa.int32()
    assert pieces.column("id").to_pylist() == sorted(pieces.column("id").to_pylist())


def test_pieces_of_one_anchor_in_many_shards():
    """Shards of a few bytes find the same repeats as one shard with everything."""
    rng = random.Random(4)
    passages = [bytes(rng.choice(letters) for _ in range(84)) for letters in (b"abcd", b"efgh", b"ijkl")]
    pieces = sorted((doc % 3, doc, passages[doc % 3][rng.randint(0, 9):rng.randint(50, 84)] + bytes([48 + 10 * (doc % 3) + doc % 7]) * 9)
                    for doc in range(240))

    def repeats(shard_bytes):
        repeated_passages.SHARD_BYTES, before = shard_bytes, repeated_passages.SHARD_BYTES
        shards = repeated_passages._Shards()
        for key, doc, piece in pieces:
            shards.add(key, doc, 0, 0, piece)
        shards.settle()
        repeated_passages.SHARD_BYTES = before
        gone = defaultdict(set)
        for doc, _, a, b in shards.found:
            gone[doc].update(range(a, b))
        return gone

    assert repeats(300) == repeats(1 << 20) != {}


def test_quality_fit_does_not_depend_on_the_order_of_rows(spark):
    from pyarrow import array

    from autotrove.llm import quality

    rows = [(prose(i, 60) + ("." if i % 2 else " ||"), i % 2) for i in range(120)]
    texts = array([prose(500 + i, 30) + (" |" if i % 3 else ".") for i in range(30)])
    scores = []
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        scores.append(quality.train(spark.createDataFrame(rows, "text string, label int").repartition(2 + seed)).score(texts).tolist())
    assert scores[0] == scores[1]
