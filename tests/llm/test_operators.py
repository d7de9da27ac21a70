"""Each operator on small rows made up for the test, nulls, ties and repeats included."""

import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import (components, decontamination, language, main_text, near_duplicates, packing, passages, quality, urls,
                          vector_search, web_archive)

DOCUMENT = "doc_id long, text string, lang string, _key string"


def words(seed, count):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijklmnop", k=5)) for _ in range(count)]


def rows(*texts):
    return [(i, text, "en", "extra") for i, text in enumerate(texts)]


def test_near_duplicates_share_a_class(spark):
    a, b = words(1, 200), words(2, 200)
    near = [*a[:100], "changed", *a[101:]]
    docs = spark.createDataFrame([*rows(" ".join(a), " ".join(near), " ".join(b), " ".join(b), None, None, "", "one two"), (0, " ".join(a), "en", "")], DOCUMENT)
    classes = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {0: (0, 3), 1: (0, 3), 2: (2, 2), 3: (2, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, 5, 6, 7]


def test_copies_edited_apart_join_their_original(spark):
    original, copies = words(20, 404), []
    for i in range(40):
        copy = list(original)
        for at in random.Random(i).sample(range(5, 395, 6), 8):
            copy[at] = f"edit{i}"
        copies.append(" ".join(copy))
    docs = spark.createDataFrame(rows(" ".join(original), *copies), DOCUMENT)
    assert {(r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect()} == {(0, 41)}


def test_pairs_in_a_crowd_of_less_similar_texts_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 7)
    original, texts = words(21, 400), []
    for pair in range(40):  # seven edits each, of which the two share three: 0.82 alike, and 0.70 with any other text
        places = random.Random(pair).sample(range(5, 395, 6), 11)
        for own in (places[3:7], places[7:]):
            copy = list(original)
            for at in places[:3] + own:
                copy[at] = f"edit{pair}x{at}"
            texts.append(" ".join(copy))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows(*texts), DOCUMENT))
    labels = [near_duplicates._labels(pa.scalar(text)) for text in texts]
    alike = {(i, j) for i in range(80) for j in range(i) if near_duplicates.aligned_similarity(labels[i], labels[j]) >= near_duplicates.SIMILARITY}
    assert {(2 * i + 1, 2 * i) for i in range(40)} == alike
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - i % 2 for i in range(80)}


def test_texts_too_far_from_a_crowd_are_not_compared_with_it(spark, monkeypatch):
    original, texts, calls, links = words(22, 400), [], [], near_duplicates._links
    for i in range(40):
        copy = list(original)
        for at in random.Random(i).sample(range(5, 395, 6), 12):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "_links", lambda *given: calls.append(given) or links(*given))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows(*texts), DOCUMENT))
    assert {r.class_size for r in classes.collect()} == {1} and len(calls) == 1


def test_texts_of_a_crowd_that_differ_too_much_are_not_read_in_pairs(spark, monkeypatch):
    original, texts, pairs, similar = words(24, 400), [], [], near_duplicates._similar
    for i in range(40):  # eight edits each: 0.7 alike at most, though each keeps enough common shingles to have a partner
        copy = list(original)
        for at in random.Random(i).sample(range(5, 395, 6), 8):
            copy[at] = f"edit{i}x{at}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "_similar", lambda met, bodies: pairs.append(met.count()) or similar(met, bodies))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows(*texts), DOCUMENT))
    assert {r.class_size for r in classes.collect()} == {1} and sum(pairs) == 0


def test_outlines_differ_by_no_more_than_the_texts():
    r = np.random.default_rng(25)
    for size, own in ((5, 1), (150, 20), (150, 150), (5000, 900)):
        shared, left, right = (r.integers(0, 2**64, n, np.uint64) for n in (size, own, own))
        a, b = (near_duplicates.outline(np.concatenate([shared, more])) for more in (left, right))
        assert 0 < np.bitwise_count((a ^ b).view(np.uint64)).sum() <= 2 * own
        assert not (near_duplicates.outline(shared) ^ near_duplicates.outline(shared[::-1])).any()


def test_links_join_components_found_before(spark):
    r, link, key = random.Random(23), "text_key long, other_key long", "text_key long, component long"
    pairs = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    names = {k: k for pair in pairs for k in pair if pair[0] != pair[1]}
    for _ in names:
        for a, b in pairs:
            if a != b:
                names[a] = names[b] = min(names[a], names[b])
    first = components.connected_components(spark.createDataFrame(pairs[::2], link))
    both = components.connected_components(spark.createDataFrame(pairs[1::2], link), first)
    for found in (both, components.connected_components(spark.createDataFrame(pairs, link))):
        assert sorted(map(tuple, found.collect())) == sorted(names.items())
    known = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], key)
    assert components.connected_components(spark.createDataFrame([(2, 3)], link), known) is known  # no search without a new connection


def test_edited_passages_of_common_lines_are_found(spark):
    lines = [words(30 + i, 28) for i in range(4)]
    for trial in range(3):
        passage, edited = [], []
        for i, line in enumerate(lines):
            passage += line + [f"first{i}"]
            edited += line + [f"other{i}"]
        pair = [" ".join(words(50 + trial, 40) + body + words(60 + trial, 40)) for body in (passage[:-1], edited[:-1])]
        alone = [" ".join(words(1000 * trial + 200 + i, 60) + lines[i % 4] + words(1000 * trial + 300 + i, 60)) for i in range(12)]
        pair[1] = " ".join(words(80 + trial, 50) + edited[:-1])
        found = passages.repeated_passages(spark.createDataFrame(rows(*pair, *alone), DOCUMENT)).collect()
        assert {r.doc_id for r in found} == {0, 1} and all(r.words >= 112 for r in found)


def test_passages_are_found_and_cut(spark):
    shared, edited = words(3, 80), words(3, 80)
    edited[40] = "edited"
    first, second, clean = words(4, 60) + shared, words(5, 30) + edited + words(6, 30), words(7, 90)
    docs = spark.createDataFrame(rows(" ".join(first), " ".join(second), " ".join(clean), None, ""), DOCUMENT)
    found = passages.repeated_passages(docs).collect()
    texts = dict(enumerate([" ".join(first), " ".join(second)]))
    assert {r.doc_id for r in found} == {0, 1} and sum(r.is_source for r in found) == 1
    assert {texts[r.doc_id][r.start:r.end] for r in found} == {" ".join(shared), " ".join(edited)}
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs).collect()}
    assert len(cut) == 5 and cut[2] == " ".join(clean)
    assert sorted([len((cut[0] + cut[1]).split())]) == [60 + 60 + 80]


def test_passages_of_common_lines_are_found(spark):
    lines = [words(502, 30), words(503, 30)]
    alone = [" ".join(words(100 + i, 40) + lines[i % 2] + words(200 + i, 40)) for i in range(80)]
    both = [" ".join(words(300 + i, 40) + lines[0] + lines[1] + words(400 + i, 40)) for i in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(rows(*both, *alone), DOCUMENT)).collect()
    assert {(r.doc_id, both[r.doc_id][r.start:r.end]) for r in found} == {(i, " ".join(lines[0] + lines[1])) for i in range(2)}


def test_benchmark_items_are_found_in_long_documents(spark):
    item, long = words(8, 20), words(9, 5000)
    docs = spark.createDataFrame(rows(" ".join(long[:2500] + item + long[2500:]), " ".join(long), " ".join(item[:10]), None, ""), DOCUMENT)
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, ""), (4, " ".join(words(10, 30)))], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(0, 1, 1.0)]
    assert decontamination.drop_contaminated(docs, items).count() == 4
    assert decontamination.find_contamination(docs, items.limit(0)).count() == 0


def test_benchmark_items_may_share_an_id_or_have_none(spark):
    texts = [" ".join(words(seed, 30)) for seed in range(30, 34)]
    items = spark.createDataFrame([(0, texts[0]), (0, texts[1]), (None, texts[2]), (None, texts[3])], "item_id long, text string")
    docs = spark.createDataFrame(rows(texts[0], texts[2], " ".join(words(34, 30))), DOCUMENT)
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(0, 0, 1.0), (1, None, 1.0)}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2]


def test_short_benchmark_items_are_found_inside_documents(spark):
    docs = spark.createDataFrame(rows("We all know the capital of France, do we not?", "capital of", "France, of capital", "Capital of FRANCE"), DOCUMENT)
    long = " ".join(words(35, 700))
    items = spark.createDataFrame([(1, "capital of France"), (2, long), (3, "?!"), (4, "know the capital of france do")], "item_id long, text string")
    found = decontamination.find_contamination(docs.union(spark.createDataFrame([(9, long, "", "")], DOCUMENT)), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (0, 4), (3, 1), (9, 2)]


def test_contamination_equals_brute_force(spark):
    r = random.Random(3)
    items = [[r.choice("abcdef") for _ in range(r.choice([2, 3, 7, 12, 40]))] for _ in range(60)]
    docs = [[r.choice("abcdef") for _ in range(200)] + item[:r.choice([len(item), len(item) // 2])] for item in items]

    def runs(text, size):
        return {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}

    want = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            size = min(5, len(item))
            if len(runs(item, size) & runs(doc, size)) >= 0.8 * len(runs(item, size)):
                want.add((d, " ".join(items[i])))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_contamination(spark.createDataFrame(rows(*map(" ".join, docs)), DOCUMENT), table).collect()
    assert {(f.doc_id, " ".join(items[f.item_id])) for f in found} == want


def test_main_text_leaves_page_furniture_out():
    html = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, of course.</div><div id=content><h1>Head &amp; line</h1><p>First,  with
      <b>bold</b> text, and<br>more.<p>Second one, somewhat longer, &eacute;t&eacute;.<script>if (a<b) "</p>"</script></div>
      <div class="comments"><p>I, for one, disagree, at length, with all of it.</p></div><footer>End</footer>"""
    assert main_text.main_text(html) == "Head & line\n\nFirst, with bold text, and more.\n\nSecond one, somewhat longer, été."
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain  text", "<!-- open", "a < b")] == ["", "", "", "plain text", "", "a < b"]


def test_main_text_keeps_long_articles_whole():
    long = "".join(f"<p>{' '.join(words(i, 60))}, and so on.</p>" for i in range(10))
    page = "<{0}><h1>Head</h1><p>Lead.</p><div>" + long + "</div><section><p>Last.</p></section></{0}>"
    for tag in ("article", "div"):
        text = main_text.main_text(page.format(tag))
        assert text.startswith("Head\n\nLead.\n\n") and text.endswith("\n\nLast.")


@pytest.mark.parametrize("furniture", [
    '<p class="notice">Notice.', '<ul><li class="share">Share<li>Listed.</ul>', '<div class="ad"><script>document.write("<div>")</script></div>',
    '<div><span class="share">Share</div>'])
def test_main_text_goes_on_after_page_furniture(furniture):
    text = main_text.main_text(f"<article>{furniture}<p>First, of two.</p><p>Second one.</p></article>")
    assert text.endswith("First, of two.\n\nSecond one.") and "Share" not in text and "Notice" not in text


def test_main_text_keeps_sections_of_an_article():
    body = "<p>A paragraph, of some length, with commas.</p>" * 3
    page = f"""<article><h2 id="market-share">Market share</h2>{body}<section id="related-work"><p>Others, too.</p></section>
      <div id="related-posts"><a href="/">More</a></div><div id="comments"><p>No!</p></div><div class="adsbygoogle">Buy</div></article>
      <article><p>Short one.</p></article>"""
    text = main_text.main_text(page)
    assert text.startswith("Market share\n\nA paragraph") and text.endswith("commas.\n\nOthers, too.")
    form = main_text.main_text(f"<body><form><h1>Head</h1>{body}</form><form><label>Find</label></form></body>")
    assert form.startswith("Head\n\nA paragraph") and form.endswith("commas.")


@pytest.mark.parametrize("part", ["<div>", "<a x", '<a "', "<div class='ad'><b>", "<div><p>a"])
def test_main_text_takes_time_by_length_only(part):
    started = time.process_time()
    main_text.main_text(part * 20000)
    assert time.process_time() - started < 5


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    pages = [(i, f"http://a/{i} x", ("é" * 600 if i % 3 else f"page {i} " * i)) for i in range(60)] + [(None, None, None)]
    folder = f"file://{tmp_path}/archives"
    files = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    read = {r.page_id: r for r in web_archive.read_archives(files, folder, split_bytes=700).collect()}
    assert len(read) == 61
    for page_id, _, html in pages:
        payload, record = (html or "").encode(), read[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == "é" * 600 and page_id != 59
        assert (record.record_type, record.refers_to) == (("revisit", 59) if revisit else ("response", None))
        assert revisit or record.payload == payload


def test_url_rules(spark):
    cases = {"http://A.Example.ORG/es/1?q": ("example.org/es/", "block"), "http://example.org/en/17#x": ("example.org/en/1", "block"),
             "http://example.org/en/2": ("org/", "allow"), "http://badexample.com/de/": ("com/de/", "block"), "http://org": (None, "allow"),
             "http://x.com/fr": (None, "allow"), "no address": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(cases)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(urls.CRAWL_RULES, "host string, path string, verdict string")
    got = sorted((r.page_id, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).select("page_id", F.coalesce("rule", F.lit("")).alias("rule"), "verdict").collect())
    assert got == sorted((i, rule or "", verdict) for i, (rule, verdict) in enumerate(cases.values()) for _ in range(2))


def test_vector_search_equals_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = [(i, r.normal(0, 0.2, 16).tolist()) for i in range(300)] + [(40, None), (60, [float("nan")] * 16), (80, [None] * 16), (7, [0.1] * 16), (8, [0.1] * 16)]
    found = vector_search.nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    usable = [(i, np.floor(64 * np.float32(v).astype(float)).astype(int)) for i, v in vectors if v and None not in v and np.isfinite(v).all()]
    for query in range(0, 300, 20):
        own = dict(usable[:300])[query]
        want = sorted((-int(v @ own), i) for i, v in usable if i != query)[:20]
        assert [(-x.score, x.vec_id) for x in sorted(found, key=lambda x: x.rank) if x.query_id == query] == want


def test_packing_is_gapless_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = ["The cat, the CAT's hat... don't!! x2 ###,", None, "", " ".join(words(11, 3000)), "Été à l'Ouest\t<|endoftext|> ΑΣ"]
    packed = packing.pack_documents(spark.createDataFrame(rows(*texts), DOCUMENT), packing.default_tokenizer()).toPandas()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    assert packed.groupby("doc_id").length.sum().tolist() == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS


def test_packing_keeps_every_limit():
    r = np.random.default_rng(2)
    lengths = np.concatenate([r.integers(1, 60, 300), [100, 100]])
    for most_documents, most_cost in ((100, 10000), (3, 10000), (100, 2500), (4, 3000)):
        bins, offsets = packing.best_fit(lengths, 100, most_documents, most_cost)
        for number in np.unique(bins):
            held = np.sort(lengths[bins == number])
            assert held.sum() <= 100 and len(held) <= most_documents and (len(held) == 1 or (held ** 2).sum() <= most_cost)
        least = max(lengths.sum() / 100, len(lengths) / most_documents, np.minimum(lengths ** 2, most_cost).sum() / most_cost)
        assert len(np.unique(bins)) <= 1.15 * least + 1


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return {name: spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")}


def test_languages_of_held_out_documents(spark, tables):
    network = language.train_on_documents(tables["documents"], 100)
    found = language.identify_languages(tables["documents"], network).where("held_out").join(tables["documents"], "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame(rows(None, "", "12 !"), DOCUMENT)
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, network).collect()} == {("und", 0.0)}
    assert language.train_on_documents(odd.limit(0)) is None
    assert language.keep_identified(odd, network).isEmpty() and language.keep_identified(odd, None).isEmpty()


def test_filters_keep_columns_named_like_their_own(spark, tables):
    own = ["text_key", "shares", "spans", "row", "held_key", "_lettered", "is_kept"]
    docs = tables["documents"].limit(40).withColumns({name: F.lit(name) for name in own})
    network = language.train_on_documents(tables["documents"], 20)
    items = spark.createDataFrame([(1, "none of the documents has these words")], "item_id long, text string")
    for kept in (language.keep_identified(docs, network), near_duplicates.drop_near_duplicates(docs),
                 passages.cut_repeated_passages(docs), decontamination.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns and not kept.isEmpty()
        assert kept.select(*own).distinct().collect() == [tuple(own)]


def test_quality_of_held_out_documents(spark, tables):
    model = quality.train_on_labels(tables["documents"], tables["labels"])
    found = quality.score_quality(tables["documents"], model).where("held_out").join(tables["labels"], "doc_id")
    assert found.where("predicted = quality").count() >= 0.95 * found.count()
    assert all(0 <= r.score <= 1 for r in quality.score_quality(spark.createDataFrame(rows(None, ""), DOCUMENT), model).collect())
