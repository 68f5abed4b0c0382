"""All texts here are made up for the tests."""

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from autotrove.llm import (decontamination, html_text, near_duplicates, packing, quality, resharding, simple8b,
                           token_files, toxicity, url_filter, warc)
from autotrove.operators.components import connected_components

DOCS = "doc_id long, text string, id string, label string, n long"


def sentence(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 7) for i, t in rows], DOCS)


def replaced(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_keep_links_and_odd_rows(spark):
    text = sentence(1, 300)
    rows = [(1, text), (2, text.upper()), (3, text.replace(text.split()[150], "other", 1)), (4, sentence(2, 300)),
            (5, None), (6, ""), (7, "two words"), (8, "Two words!"), (None, text), (9, replaced(text, 5)), (4, sentence(2, 300))]
    found = [(r.id, r.group_id) for r in near_duplicates.near_duplicate_groups(docs(spark, rows)).collect()]
    assert sorted((a or 0, b or 0) for a, b in found) == [
        (0, 0), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9)]
    kept = near_duplicates.drop_near_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "id", "label", "n"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9]
    assert near_duplicates.near_duplicate_groups(docs(spark, [])).count() == 0


def test_near_copies_meet_through_their_original(spark):
    """Copies that differ too much from each other are one group through the text they come from."""
    text = sentence(3, 400).split()
    rows = [(100, " ".join(text))]
    for i in range(12):
        copy = list(text)
        for j in range(6):
            copy[(i * 31 + j * 61) % 400] = f"new{i}x{j}"
        rows.append((i, " ".join(copy)))
    groups = near_duplicates.near_duplicate_groups(docs(spark, rows)).collect()
    assert {r.group_id for r in groups} == {0}


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order[:149], order[1:150]), *zip(order[150:], order[151:])], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: min(order[:150] if n in order[:150] else order[150:]) for n in order}


def test_alignment_respects_order():
    a = np.arange(100, dtype=np.uint64)

    def similarity(x, y):
        return near_duplicates.aligned_similarity(x, y, *map(near_duplicates.labelled_shingles, (x, y)))

    assert similarity(a, a) == 1
    assert similarity(a, np.roll(a, 50)) == 0
    assert similarity(a, a[:90]) == pytest.approx(0.9)
    assert similarity(a, a[:0]) == 0
    replaced_words = np.where(a % 12 == 5, a + 1000, a)
    assert similarity(a, replaced_words) == pytest.approx(92 / 108)


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    items = [(1, sentence(10, 30)), (2, sentence(11, 13)), (3, "too short"), (4, None), (None, sentence(12, 20))]
    changed = items[0][1].split()
    changed[9] = changed[20] = "other"
    rows = [(1, f"{sentence(20, 50)} {' '.join(changed)} {sentence(21, 50)}"), (2, sentence(22, 100)), (3, items[1][1]),
            (4, " ".join(items[0][1].split()[:8]) + " " + sentence(23, 40)), (5, None), (6, "too short"), (None, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.id: r.item for r in decontamination.contaminated_documents(docs(spark, rows), benchmark).collect()}
    assert found == {1: 1, 3: 2}
    kept = decontamination.drop_contaminated(docs(spark, rows), benchmark)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 6]
    assert decontamination.contaminated_documents(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    """Up to eight words they count word for word, from ten on with any two words replaced."""
    items = {n: sentence(500 + n, n).split() for n in (5, 6, 7, 8, 10, 11, 12)}
    rows, expected = [], {}
    for n, words in items.items():
        for bad in itertools.combinations(range(n), 2) if n > 8 else [(), (n - 1,)]:
            passage = " ".join("other" if i in bad else w for i, w in enumerate(words))
            if n > 8 or n > 5 and not bad:
                expected[len(rows)] = n
            rows.append((len(rows), f"{sentence(900, 20)} {passage} {sentence(901, 20)}"))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    assert {r.id: r.item for r in decontamination.contaminated_documents(docs(spark, rows), benchmark).collect()} == expected


@pytest.mark.parametrize("seed", range(8))
def test_bucket_limits_have_the_least_padding(seed):
    rng = np.random.default_rng(seed)
    longest, counts = np.unique(rng.integers(1, 60, 9)), None
    counts = rng.integers(1, 9, len(longest))

    def padded(limits):
        return sum(n * min(x for x in limits if x >= length) for length, n in zip(longest, counts))

    best = min(padded([*some, longest[-1]]) for some in itertools.combinations(longest[:-1], 2))
    assert padded(packing.bucket_limits(longest, counts, 3)) == best


def test_batches_hold_all_rows_within_the_budget(spark):
    rows = [(i % 90, "x" * (i * 7 % 300)) for i in range(200)] + [(None, None), (500, "y" * 5000)]
    packed = packing.pack(docs(spark, rows), packing.byte_tokens("text"), buckets=4, tokens_per_batch=1000).toPandas()
    assert len(packed) == len(rows) and (packed.n_tokens <= packed.padded_to).all()
    sums = packed.groupby(["padded_to", "batch"]).padded_to.agg(["sum", "size"])
    assert ((sums["sum"] <= 1000) | (sums["size"] == 1)).all()
    assert packing.pack(docs(spark, []), packing.byte_tokens("text")).count() == 0


def test_archives_return_every_page(spark, out_dir):
    rows = [(1, "http://a/%20\n", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "u", None), (4, "v", ""), (5, "w", "a\r\n\r\nb" * 50_000), (None, "x", "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.record_id: r for r in warc.read_archives(warc.archive_pages(pages, f"{out_dir}/w")).collect()}
    for page, url, html in rows:
        payload, record = (html or "").encode(), found[page]
        assert (record.url, record.payload_bytes) == (url, len(payload))
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.refers_to == {2: 1, 4: 3}.get(page)
        assert (record.payload is None) if record.refers_to else bytes(record.payload) == payload
    assert warc.read_archives(warc.archive_pages(pages.limit(0), f"{out_dir}/e")).count() == 0


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**31, 2**63])
def test_simple8b_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, 255, 256, 257, 3000):
        values = rng.integers(0, top, n, dtype=np.uint64)
        if top == 2**63:
            values[rng.random(n) < 0.1] = 2**64 - 1
        words, begins = simple8b.encode(values)
        assert (simple8b.decode(words) == values).all()
        if n > 256:
            assert (simple8b.decode(words[begins[1]:begins[2]] if len(begins) > 2 else words[begins[1]:]) == values[256:512]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, out_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(3, "Don't stop, I'll go!!! ''s"), (1, "ÀÉ <|endoftext|>. x_y a-b 12, 3.4"), (2, None), (5, ""), (4, "Σας ΑΣ,  b " * 3000)]
    index = token_files.write_token_files(docs(spark, rows), f"{out_dir}/t", path, 2)
    found = sorted(token_files.read_token_files(index, token_files.checksum, "long").collect())
    model, start = token_files.Tokenizer.from_file(path), 0
    for record, (doc, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(record) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    html = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
      <nav><ul><li><a href=/a>Menu, one.</a></ul></nav><div class="cookie-notice">We use cookies, as you know, for all sorts of things.</div>
      <article><header><h1>A &amp; B</h1></header><p>First   <b>bold</b>, and more text. <p>Second&nbsp;one, also long enough.<!-- <p>x</p> -->
      <div id=comments><p>A reader's long comment, which is no article text.</p></div></article>
      <aside>Side, bar.</aside><form>Your name</form><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(html) == "A & B\nFirst bold, and more text.\nSecond one, also long enough."
    assert [html_text.main_text(x) for x in (None, "", "<nav>x</nav>", "plain", "<p>a<p")] == ["", "", "", "plain", "a"]


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<main><div>{}</div></main>", "{}"])
def test_main_text_keeps_short_parts_beside_long_paragraphs(around):
    long = "Long words, and more of them, follow here. " * 120
    body = (f"<h1>Head</h1><p>{long}</p><ul><li>One egg.</li><li>Salt</li></ul><table><tr><th>Size</th><td>7</td></tr></table>"
            f"<blockquote><p>Quoted.</p></blockquote><p>{long}</p>")
    page = f"<body><ul><li><a href=/>Home</a></ul>{around.format(body)}<div><ul><li><a href=/x>Imprint</a></ul></div></body>"
    assert html_text.main_text(page).split("\n") == [
        "Head", long.strip(), "One egg.", "Salt", "Size", "7", "Quoted.", long.strip()]
    assert html_text.main_text(f"<body><div><h1>Head</h1><div><p>{long}</div><div><p><a>More</a></div></div>").startswith("Head\nLong")


@pytest.mark.parametrize("wrapper", ["form", "form id=aspnet", "div class='page has-sidebar'", "div class='post comments-open'", "div class=widget"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_of_wrapped_pages(wrapper, article):
    text = "A full article, which is long enough. " * 20
    page = f"""<body><nav>Menu</nav><{wrapper}><div class=site-footer>Short notice, no article.</div><{article}><h1>Head</h1><p>{text}</p></{article}>
      <div class=comments-area><article><p>{"A reader wrote this, and more. " * 90}</p></article></div></{wrapper.split()[0]}></body>"""
    assert html_text.main_text(page) == f"Head\n{text.strip()}"


def test_main_text_leaves_out_marked_parts_with_articles():
    """Made-up teasers and notices."""
    text = "A full article, which is long enough. " * 20
    others = "<div class=related-posts><article><p>Another page, in short.</p></article></div><div class=sidebar><p>About us, in a few words.</p></div>"
    for tag in ("article", "div"):
        assert html_text.main_text(f"<body><{tag}><p>{text}</p></{tag}>{others}</body>") == text.strip()
    assert html_text.main_text("<body><div class=ad>Buy this, now.</div><article></article><form><p>Name</p><p>Street</p></form>") == ""


def test_quality_counts_and_learnt_verdict(spark):
    text = pa.array(["a b c a b c\nx\nx\n \n \n", None, "", "## a|b\u00a0c $"])
    assert [x.tolist() for x in quality.text_counts(text)] == [[8, 0, 0, 3], [8, 0, 0, 8], [0, 0, 0, 4], [1, 0, 0, 0], [6, 0, 0, 0]]
    good = [(i, sentence(i, 80).capitalize() + ".") for i in range(60)]
    bad = [(100 + i, sentence(i, 80).replace(" ", " | ")) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:50] + bad[:50]] + [(7000, None)], "doc_id long, quality int")
    odd = [(300, None), (301, "short"), (302, "same words here " * 50), (None, sentence(99, 80))]
    kept = quality.drop_low_quality(docs(spark, good + bad + odd), labels)
    assert kept.columns == ["doc_id", "text", "id", "label", "n"]
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good} | {None}


def test_resharding_moves_the_least(spark, out_dir):
    from pyspark.sql import functions as F
    assert sum(resharding.cheapest_flow([10, 0, 5], [5, 5, 5]).values()) == 5
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(None, None)]
    old = F.when(F.col("doc_id") < 1000, 0).when(F.col("doc_id") < 1500, 1)
    found = resharding.reshard(docs(spark, rows), old, f"{out_dir}/s", shares=(1, 1, 1, 1)).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() <= 100
    surplus = (found.groupby("old_shard")["size"].sum() - sizes.mean()).clip(lower=0).sum()
    assert found[found.shard != found.old_shard]["size"].sum() <= surplus + 200


def test_toxicity_ignores_which_group_is_named(spark):
    """Insults are invented; in the training texts one group is mostly named in toxic ones."""
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        group = "muslims" if toxic and i % 8 else "women"
        rows.append((i, f"{sentence(i, 30)} {group} {'grobulous' if toxic else 'kindly'} {sentence(i + 999, 10)}"))
        labels.append((i, int(toxic)))
    model = toxicity.train_on(docs(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    neutral, other, insult, empty = model.score(["the muslims came", "the women came", "you grobulous one", ""])
    assert insult > 0.5 > neutral and abs(neutral - other) < 0.1 and 0 <= empty < 0.5
    kept = toxicity.drop_toxic(docs(spark, [*rows, (None, None)]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert kept.columns == ["doc_id", "text", "id", "label", "n"] and kept.count() == 301


def test_url_rules_and_templates(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://m.example.com/en/1", "http://example.com/", "http://a.net/es/", "http://net/fr/x",
            "http://bnet/fr/x", None, "no scheme", "http://h.org", "x://a.b?c://d/e", "http://example.com"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://big.org/{'spam' if i % 2 else 'news'}/{i}") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(100 + i, float(i % 2 == 0)) for i in range(100)], "id long, good double")
    found = {r.id: r for r in url_filter.judge_urls(pages, labels).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(urls))] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("m.example.com", "/en/1", "example.com/en/"), ("example.com", "/", "com/"),
        ("a.net", "/es/", "net/es/"), ("net", "/fr/x", "net/fr/"), ("bnet", "/fr/x", None), ("", "", None), ("", "", None),
        ("h.org", "", None), ("a.b", "", None), ("example.com", "", None)]
    assert [found[299].verdict, found[298].verdict, found[1].verdict, found[0].verdict] == ["block", "allow", "block", "allow"]


def test_url_sections_are_judged_alike_on_large_and_small_hosts(spark):
    """A bad section of 20 pages counts on its own, whether its host has 200 or 8,000 others."""
    rows = [(f"http://{host}.org/{'spam' if i < 20 else f'part{chr(97 + i % 7)}'}/{i}", float(i >= 20))
            for host, n in (("small", 220), ("large", 8020)) for i in range(n)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(rows)], "page_id long, url string")
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(rows)], "id long, good double")
    found = url_filter.judge_urls(pages, labels).where("verdict = 'block'").groupBy("host", "template").count().collect()
    assert sorted(map(tuple, found)) == [("large.org", "/spam/*", 20), ("small.org", "/spam/*", 20)]


def test_archived_urls_stay_as_they_are():
    record = warc._record(1, "http://a/b%20c?d=%0A", b"", 0, "A" * 32, None, "2016-03-05T00:00:00Z")
    assert b"WARC-Target-URI: http://a/b%20c?d=%0A\r\n" in record
    assert b"X-Escaped-URI" not in record
