"""Each corpus operator against brute force, a round trip or held-out labels, with odd rows among the input."""

from __future__ import annotations

import random
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm import decontaminate, hnsw, jobs, licences, packing, pages, quality, simhash, toxicity, training, transcripts, wavelet
from arrears.llm.graph import components
from arrears.llm.text import WordEncoder, text_session

DOC = "doc_id long, text string, lang string, source string, score string"
WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "rt", "st", "m")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, and rows that are NULL, empty, blank, very long or repeated; ``score`` clashes with result names."""
    text_session(spark)
    rows = [(k, prose(k, 60), "en", f"s{k % 3}", "x") for k in range(20)]
    rows += [(20, None, None, None, None), (21, "", "en", "s0", ""), (22, " \n\t ", "en", "s0", ""), (23, prose(23, 30_000), "en", "s1", "")]
    rows += [(24, prose(3, 60), "en", "s0", ""), (25, "Ünï <|endoftext|> a\x1cb Σς x,y", "fr", "s2", ""), (5, prose(5, 60), "en", "s2", "x")]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary()


def reference_ids(vocabulary, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_the_tokenizer(vocabulary):
    encoder = WordEncoder(vocabulary, most_chars=50)
    for text in ["", "The the, THE.", "été é", "a\x85b　c\x1dd", "ΑΣ ΑΣ,", "it's 12.5%...", "<|endoftext|>x", prose(1, 200)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference_ids(vocabulary, text), text


def test_components_reach_the_smallest_node(spark):
    chain = [(k, k + 1) for k in range(10, 40)] + [(50, 51), (51, 50), (60, 60), (7, 40)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 7 for k in [7, *range(10, 41)]} | {50: 50, 51: 50} or got == {k: 7 for k in range(10, 41)} | {51: 50}


def test_simhash_groups_equal_brute_force(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {(r.doc_id, int(r.fingerprint, 16)) for r in rows}
    label = {p: p[0] for p in prints}
    for _ in range(len(prints)):
        for p in prints:
            label[p] = min(label[q] for q in prints if (p[1] ^ q[1]).bit_count() <= 2)
    assert all(r.component_id == label[r.doc_id, int(r.fingerprint, 16)] for r in rows)
    assert {r.doc_id for r in rows if r.component_id == 20} == {20, 21, 22}
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns and 24 not in {r.doc_id for r in kept.collect()}


def test_documents_without_an_id_are_kept_once(spark, docs):
    alone, twice, copied = prose(501, 60), prose(502, 60), prose(3, 60)
    nameless = spark.createDataFrame([(None, t, "en", "s0", "") for t in (alone, twice, twice, copied)], DOC)
    kept = simhash.keep_first_of_each_group(docs.union(nameless))
    rows = kept.collect()
    assert kept.columns == docs.columns and sorted(r.text for r in rows if r.doc_id is None) == sorted([alone, twice])
    assert sum(r.text == copied for r in rows) == 1


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_pairs_equal_popcounts(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = (base[rng.integers(0, 12, 300)] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    cells = np.sort(rng.integers(0, 4, 300))
    every = np.ones(300, bool)
    i, j = simhash.close_pairs(prints, cells, every, every, radius)
    want = {(a, b) for a in range(300) for b in range(300) if cells[a] == cells[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == want


def test_packing_places_every_token_once(docs, vocabulary):
    rows = packing.pack(docs, vocabulary, 2, sequence_tokens=256).toPandas()
    for _, x in rows.groupby("sequence_id"):
        x = x.sort_values("offset")
        assert x.offset.tolist() == [0, *np.cumsum(x.length)[:-1]] and x.length.sum() <= 256
    got = {d: b"".join(x.sort_values("start").ids) for d, x in rows.groupby("doc_id")}
    want = {r.doc_id: np.array([*reference_ids(vocabulary, r.text), 2], "<u4").tobytes() for r in docs.collect()}
    # The repeated document is there twice, and the two may be cut at different places.
    assert len(got.pop(5)) == 2 * len(want[5])
    assert got == {d: x for d, x in want.items() if d != 5}
    assert rows.length.sum() == sum(len(want[r.doc_id]) // 4 for r in docs.collect())


def test_round_robin_keeps_the_wanted_mixture():
    from collections import deque

    queues = {"a": deque((10, "a") for _ in range(900)), "b": deque((30, "b") for _ in range(100))}
    sent = list(packing.round_robin(queues, {"a": 0.75, "b": 0.25}, 400))
    first = sent[:300]
    share = sum(n for n, s in first if s == "a") / sum(n for n, _ in first)
    assert len(sent) == 1000 and abs(share - 0.75) < 0.05


def test_token_index_round_trip(spark, docs, vocabulary, tmp_path):
    path = str(tmp_path / "tokens")
    wavelet.write_tokens(docs, path, vocabulary, 1, 49_408)
    rows = sorted(wavelet.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    text = {r.doc_id: r.text for r in docs.collect()}
    start, ends = 0, []
    for r in rows:
        ids = [*reference_ids(vocabulary, text[r.doc_id]), 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        ends.append(start)
    assert wavelet.token_positions(spark, path, 1).count() == len(ends)


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(3).integers(0, 90, 3000)
    matrix = wavelet.WaveletMatrix.build(ids, 7)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.count(5, 1111) == (ids[:1111] == 5).sum() and matrix.count(1000) == 0
    assert [matrix.select(5, k) for k in range(matrix.count(5))] == np.flatnonzero(ids == 5).tolist()


def test_leaks_are_found_in_copies_and_paraphrases_only(spark, docs):
    passages = [(1, prose(901, 40)), (2, prose(902, 17)), (3, None), (4, "")]
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    swapped = passages[0][1].split()
    swapped[3::11] = ["other"] * len(swapped[3::11])
    planted = [(101, f"{prose(7, 50)} {passages[0][1]} {prose(8, 50)}"), (102, passages[1][1].upper()), (103, " ".join(swapped))]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    search = decontaminate.prepare_search(every, benchmark)
    found = {(r.doc_id, i.item_id) for r in every.select("doc_id", decontaminate.leaks(search).alias("x")).collect() for i in r.x}
    assert found == {(101, 1), (102, 2), (103, 1)}
    nothing = decontaminate.prepare_search(every, benchmark.limit(0))
    assert every.where(F.size(decontaminate.leaks(nothing)) > 0).count() == 0


def test_every_copy_is_found_for_a_large_benchmark(spark):
    # Made-up words, too many for the passages to have a few dimensions in common.
    rng = random.Random(11)
    passages = [(k, " ".join(f"w{int(20_000 * rng.random() ** 2)}" for _ in range(rng.randrange(10, 60)))) for k in range(2000)]
    texts = [(k, f"{prose(k, 30)} {text} {prose(k + 1, 30)}") for k, text in passages]
    every = spark.createDataFrame(texts, "doc_id long, text string")
    search = decontaminate.prepare_search(every, spark.createDataFrame(passages, "item_id long, text string"))
    found = {(r.doc_id, i.item_id) for r in every.select("doc_id", decontaminate.leaks(search).alias("x")).collect() for i in r.x}
    assert found == {(k, k) for k in range(2000)}


def test_common_subsequence_equals_the_table():
    rng = random.Random(4)
    for _ in range(50):
        a, b = ([rng.randrange(1, 5) for _ in range(rng.randrange(1, 12))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            old = row[:]
            for k, y in enumerate(b):
                row[k + 1] = old[k] + 1 if x == y else max(old[k + 1], row[k])
        assert decontaminate.common_subsequence(decontaminate._masks(a), len(a), b) == row[-1]


@pytest.mark.parametrize("job", [jobs.score_quality, jobs.score_toxicity])
def test_held_out_labels_are_predicted(spark, sf001, job):
    label = "quality" if job is jobs.score_quality else "toxic"
    rows = job(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").where(F.col(label).isNotNull()).toPandas()
    assert len(rows) > 20 and rows.score.between(0, 1).all()
    assert (rows.predicted == rows[label]).mean() >= 0.9


def test_scores_of_odd_texts_are_defined(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    field, grammar = quality.train_quality(docs, labels), toxicity.train_toxicity(docs, labels)
    rows = docs.select("doc_id", quality.quality_score(field).alias("q"), toxicity.toxicity_score(grammar).alias("t")).collect()
    assert len(rows) == docs.count() and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in rows)


def test_context_changes_what_a_match_weighs():
    # Made-up insults for the test.
    grammar = toxicity.Grammar({"blorg": 1.0}, {"snark": 1.0})
    plain, negated, reported, clean = grammar.score(["You are a blorg.", "You are not a blorg.", "He said blorg.", "You are kind."])
    assert plain > negated > clean and plain > reported > clean
    assert grammar.score(["snarkling"]) > clean


def test_small_world_recall():
    x = np.random.default_rng(2).normal(size=(4000, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found, _ = hnsw.SmallWorld.build(x).search(x[:200], 64)
    best = np.argsort(-(x[:200] @ x.T), axis=1)[:, :10]
    assert np.mean([len(set(f) & set(b)) / 10 for f, b in zip(found, best)]) > 0.9


def test_licence_scan_equals_a_plain_dice(spark, docs):
    text = "released under THE mit license!!"
    long = licences.PARAGRAPHS[0][1].replace(", ", ",\n")
    rows = [(201, f"intro\n{text}\nend", 1), (202, long, 1), (203, "Released to the public under a licence", 1), (204, text, 1), (204, text, 1)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string, similarity int").select("doc_id", "text"))
    got = {r.doc_id: r for r in licences.scan(every, licences.templates(spark)).collect()}
    assert set(got) == {201, 202, 204} and {r.licence for r in got.values()} == {"MIT"}
    assert all(0.8 <= r.similarity <= 1 for r in got.values())
    assert licences.scan(every.limit(0), licences.templates(spark)).count() == 0


def test_each_licence_is_reported_under_its_own_name(spark):
    gnu = "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."
    headers = {
        "GPL-2.0": gnu.format("program", ";", "", "2"),
        "GPL-3.0": gnu.format("program", ":", "", "3"),
        "LGPL-2.1": gnu.format("library", ";", "Lesser ", "2.1"),
        "LGPL-3.0": gnu.format("program", ":", "Lesser ", "3"),
        "AGPL-3.0": gnu.format("program", ":", "Affero ", "3"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "BSD-2-Clause": "\n\n".join(licences.BSD),
        "BSD-3-Clause": "\n\n".join([*licences.BSD, licences.BSD_NAMES]),
    }
    cases = [*headers.items(), ("BSD-2-Clause", "\n".join(licences.BSD)), ("BSD-3-Clause", "\n".join([*licences.BSD, licences.BSD_NAMES])), *licences.PARAGRAPHS]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence) for r in licences.scan(rows, licences.templates(spark)).collect())
    assert found == [(k, licence) for k, (licence, _) in enumerate(cases)]
    assert {licence for licence, _ in cases} == set(licences.NAMES)


def test_notices_that_readmes_hold(spark):
    lines = [
        ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details"),
        ("MIT", "The MIT License (MIT)"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        ("ISC", "Thanks for reading all of this. Released under the ISC License. Pull requests are welcome."),
        (None, "This project is licensed under the Hedgehog License - see the LICENSE file for details"),
        (None, "The water was released under the bridge - see the map."),
    ]
    rows = spark.createDataFrame([(k, f"Title\n\n{text}\n") for k, (_, text) in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: (r.licence, r.similarity) for r in licences.scan(rows, licences.templates(spark)).collect()}
    assert {k: x[0] for k, x in found.items()} == {k: licence for k, (licence, _) in enumerate(lines) if licence}

    def pairs(text):  # the coefficient worked out plainly
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(words, words[1:]))

    known = [pairs(r.text) for r in licences.templates(spark).collect()]
    blocks = {0: lines[0][1].split(" - ")[0], 1: lines[1][1], 2: lines[2][1], 3: "Released under the ISC License"}
    for k, block in blocks.items():
        assert found[k][1] == pytest.approx(max(2 * len(pairs(block) & t) / (len(pairs(block)) + len(t)) for t in known))


def test_pages_follow_their_hosts_layout(spark):
    body = "<div class='post-{k}'><h1>T{k}</h1><p>{a}<p>caf&eacute; &amp; {b}</div>"
    frame = "<html><body><nav>menu</nav>{x}<div class='sidebar'>{s}</div><div class='comments'><p>nice</p></div><footer>f</footer></body></html>"
    rows = [(k, "http://h.example/x", frame.format(x=body.format(k=k, a=prose(k, 50), b="b"), s="ads " * 5), 1) for k in range(5)]
    rows.append((9, "http://h.example/y", "<html><body><div class='post-9'><p>short</p></div><div class='other'>" + prose(1, 80) + "</div>", 1))
    rows += [(10, None, None, 1), (11, "", "", 1), (12, "nohost", "just text", 1)]
    got = {r.page_id: r for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert all(got[k].text == f"T{k}\n{prose(k, 50)}\ncafé & b" for k in range(5))
    assert got[9].text == "short" and got[10].text == got[11].text == "" and got[12].text == "just text"
    assert all(r.n_chars == len(r.text) for r in got.values())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<main><header class='entry-header'><h1 class='header'>T</h1></header><p>a  b<br>c</p></main>", "T\na b c"),
        ("<div class='content has-sidebar'><p>a</p><div id='cookie-notice'>ok</div><div style='display: none'>x</div></div>", "a"),
        ("<article><p>a &lt; b<script>if (a</b) {}</script></p><form>f</form><section class='comments'><p>c</p></section></article>", "a < b"),
        ("<header>site</header><ul class='menu'><li>m</ul><article><ul><li>one<li>two</ul><!-- <p>no</p> --></article>", "one\ntwo"),
        ("<article><h1>Title</h1><p>Lead</p><div class='entry-content'><p>" + "long text " * 40 + "end</p></div></article>", "Title\nLead\n" + "long text " * 40 + "end"),
        ("<body><div class='post'><h1>Title</h1><div class='intro'><p>Lead</p></div><div class='text'><p>" + "more " * 90 + "end</p></div></div><div>stray</div>", "Title\nLead\n" + "more " * 90 + "end"),
        ("<article><div class='post-header'><h1>T</h1></div><div class='side-by-side'><p>a</p><p>b</p></div></article>", "T\na\nb"),
        ("<article><div class='entry-header'><h1>T</h1></div><p title=it's>one</p><p>it's two</p></article>", "T\none\nit's two"),
        ("<article><p>a <span class='ad'>buy <span>now</span> !</span>b <span class='note'>c</span></p><p>d</p></article>", "a b c\nd"),
        ("<body><div class='site-header'><p>site</p></div><div class='side'><p>x</p></div><article><p>a</p></article></body>", "a"),
        ("<body><div>stray</div><div class='w-1/2'><article><p>first one</p></article><article><p>second</p></article></div>", "first one\nsecond"),
    ],
)
def test_main_text_leaves_out_what_is_not_the_article(html, text):
    assert pages.main_text(html, pages.vote(html)) == text


def test_an_article_off_the_hosts_winning_path_is_found():
    usual = "<body><article class='story'><p>" + prose(1, 60) + "</p></article></body>"
    other = "<body><article class='story'><p>A caption.</p></article><article class='long-read'><h1>T</h1><p>" + prose(2, 60) + "</p></article></body>"
    assert pages.main_text(other, pages.vote(usual)) == "A caption.\nT\n" + prose(2, 60)


@pytest.mark.parametrize("page", ["<div class='x'><p>a</p></div>" * 100_000, "<div class='x'><p>a</p></b></li>" * 100_000])
def test_pages_of_very_many_containers_take_linear_time(page):
    start = time.monotonic()
    assert pages.main_text(page, pages.vote(page)).count("a") == 100_000
    assert time.monotonic() - start < 30


def test_page_ids_beside_a_null_come_back_unchanged(spark):
    rows = [(2**53 + 1, "u", "<p>a</p>"), (None, "u", "<p>b\U0001f600</p>")]
    got = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {(r.page_id, r.text, r.n_chars) for r in got} == {(2**53 + 1, "a", 1), (None, "b\U0001f600", 2)}


def test_transcripts_recover_roles(spark):
    # Made-up chats for the test.
    turns = [(c, t, r, f"{m}{prose(c * 10 + t, 12)}\n{prose(c, 5)}") for c in range(30) for t, (r, m) in enumerate([("system", "System: "), ("user", "User: "), ("assistant", "Bot: "), ("user", "User: ")])]
    turns += [(99, None, "user", "User: x"), (99, 1, None, None), (None, 0, "other", "x")]
    model = transcripts.train(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    raw = "User: hello there\nmore\nBot: hi\nUser: bye"
    chats = spark.createDataFrame([(1, raw, "x"), (2, None, ""), (3, " ", "")], "conv_id long, text string, role string")
    got = [(r.role, r.text) for r in transcripts.parse(chats, model).orderBy("turn").collect()]
    assert got == [("user", "hello there\nmore"), ("assistant", "hi"), ("user", "bye")]
    shown = {r.conv_id: r.chat for r in transcripts.format_chats(chats, model).collect()}
    assert shown[2] == shown[3] == "" and shown[1].startswith("<|user|>\nhello there\nmore\n<|end|>\n<|assistant|>")


def test_long_ids_beside_a_null_are_not_rounded(spark, vocabulary, tmp_path):
    rows = [(2**53 + 1, "User: a"), (None, "User: b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    wavelet.write_tokens(docs, str(tmp_path / "ids"), vocabulary, 1, 49_408)
    assert {r.doc_id for r in wavelet.read_documents(spark, str(tmp_path / "ids")).collect()} == {2**53 + 1, None}
    turns = spark.createDataFrame([(1, 0, "user", "User: a")], "conv_id long, turn int, role string, text string")
    chats = docs.withColumnRenamed("doc_id", "conv_id")
    model = transcripts.train(turns)
    assert {r.conv_id for r in transcripts.parse(chats, model).collect()} == {r.conv_id for r in transcripts.format_chats(chats, model).collect()} == {2**53 + 1, None}


def test_weighted_rows_equal_repeated_rows():
    rng = np.random.default_rng(2)
    x, y, n = rng.random((30, 3)), rng.integers(0, 2, 30), rng.integers(1, 5000, 30)
    repeated = training.fit_logistic(np.repeat(x, n, axis=0), np.repeat(y, n), np.zeros(4))
    assert np.allclose(training.fit_logistic(x, y, np.zeros(4), counts=n), repeated, atol=1e-6)
