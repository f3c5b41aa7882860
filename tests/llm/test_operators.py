"""Corpus operators against brute force, public tokenizers and planted cases, on small rows
made up for these tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import models

from wellplan.llm import (
    byte_bpe,
    decontaminate,
    licenses,
    main_text,
    pii,
    secrets,
    simhash,
    toxicity,
    unigram,
    vector_links,
)
from wellplan.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def _random_texts(count, pieces, longest=40, seed=5):
    chooser = random.Random(seed)
    return ["".join(chooser.choices(pieces, k=chooser.randint(0, longest))) for _ in range(count)]


@needs_tokenizers
def test_bpe_equals_the_public_encoder_and_round_trips():
    ranks = read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = ByteBpe(ranks)
    texts = _random_texts(500, ["the", " ", "\n", "é", "漢", "😀", "'s", "12", "ab", "\x85"])
    for text in [*texts, "", "a" * 5000, "ab" * 3000, " " * 3000]:
        ids = coder.encode(text)
        assert ids == public.encode_ordinary(text)
        assert coder.decode(ids).decode() == text


@needs_tokenizers
def test_bpe_of_many_texts_shares_rank_lookups_and_survives_a_full_cache(monkeypatch):
    ranks = read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _random_texts(300, [" ", " ", "qu", "é", "tion", "漢", "er", "\n", "x", "ß"], longest=200)
    expected = [public.encode_ordinary(text) for text in texts]
    lookups = []
    lowest = byte_bpe.RankQueue.lowest
    monkeypatch.setattr(byte_bpe.RankQueue, "lowest", lambda queue: lookups.append(1) or lowest(queue))
    coder = ByteBpe(ranks)
    assert list(coder.encode_all(texts)) == expected
    assert len(lookups) < len(coder.cache)
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 500)
    monkeypatch.setattr(byte_bpe, "SPLIT_TOGETHER", 1000)
    monkeypatch.setattr(byte_bpe, "MERGED_TOGETHER", 50)
    coder = ByteBpe(ranks)
    assert list(coder.encode_all(texts)) == expected
    assert len(coder.cache) <= 500


def test_bpe_takes_up_a_lower_rank_that_a_merge_opens():
    tokens = [b"a", b"b", b"c", b"abc", b"ab", b"bc", b"ca", b"abca"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(letters) for n in range(1, 8) for letters in itertools.product("abc", repeat=n)]
    assert list(ByteBpe(ranks).encode_all(texts)) == [public.encode_ordinary(text) for text in texts]


@needs_tokenizers
def test_unigram_counts_equal_the_public_tokenizer():
    pieces = unigram.read_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    bytes_left = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    public = models.Unigram([("<unk>", 0.0), *pieces.items(), *bytes_left], 0, True)
    counter = unigram.UnigramCounter(pieces)
    for text in _random_texts(500, ["the ", "token", "er ", "  ", "é", "漢", "😀", "\n", "a", "ción"]):
        expected = len(public.tokenize("▁" + text.replace(" ", "▁"))) if text else 0
        assert counter.count(text)[1] == expected


def test_personal_data_equals_plain_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and pii.passes_luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15),
    }
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")
    for pieces in ("0123. -+@a", "1.2", "+12 .-()@", "a@b.-c1", "4111 -1"):
        for text in _random_texts(400, list(pieces)):
            expected = [(k, *m.span()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])]
            assert [s for s in pii.personal_data(text) if s[0] in patterns] == expected


@pytest.mark.parametrize("cue", ["IBAN: ", "Iban ", "iban:"])
@pytest.mark.parametrize("account", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", " Bitte", " 12 EUR", " BIC COBADEFF", "."])
def test_accounts_end_where_their_country_says(cue, account, after):
    # Well-known sample accounts in made-up lines.
    spans = [s for s in pii.personal_data(cue + account + after) if s[0] == "iban"]
    assert spans == [("iban", len(cue), len(cue) + len(account))]
    assert not [s for s in pii.personal_data(cue + account[:-1] + after[:1]) if s[0] == "iban"]


def test_secrets_copied_by_many_owners_are_examples(spark):
    # Made-up credentials.
    shared, own = "password=Sample1234567", "token: 'q8Zt71LmXw30'"
    rows = [(i, f"x {shared} y", f"owner{i}") for i in range(3)] + [(9, f"{own} {shared}", "owner9"), (10, None, None), (11, "", "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    masked = {r.doc_id: r.text for r in secrets.mask_owned(docs, "text", "source", "lang").collect()}
    assert masked == {0: f"x {shared} y", 1: f"x {shared} y", 2: f"x {shared} y", 9: f"[secret]' {shared}", 10: None, 11: ""}


@pytest.mark.parametrize("radius", [2, 3])
def test_close_fingerprints_equal_brute_force(spark, radius):
    chooser = random.Random(3)
    prints = {0, 1, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        base = chooser.getrandbits(64)
        for _ in range(5):
            prints.add(base ^ sum(1 << b for b in chooser.sample(range(64), chooser.randint(0, 4))))
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    signed = values.astype(np.int64).tolist()
    expected = {tuple(sorted((signed[i], signed[j]))) for i, j in itertools.combinations(range(len(signed)), 2) if near[i, j]}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_near_duplicates_keep_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long), (8, long + " more"), (1, "other words here now"), (2, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first_of_group", F.lit(1))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} <= {1, 2, 3, 8} and {1, 2, 3} <= {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [500_000, 7])
def test_benchmark_windows_equal_brute_force(spark, block):
    texts = _random_texts(60, ["a ", "b ", "Ca-", "é\n"], 60)
    items = [(i, t) for i, t in enumerate([*_random_texts(8, ["a ", "b ", "ca "], 12, 8), "b", "", None, texts[3]])]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block=block)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in found.collect():
        words, hit, names = split([*texts, None][row.doc_id]), set(), set()
        for name, item in items:
            own = split(item)
            for window in [own[k : k + 10] for k in range(max(1, len(own) - 9))] if own else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(name)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), names)


def test_linked_vectors_with_odd_rows(spark):
    near = [[1.0, 0.0, 0.01 * i] for i in range(5)]
    odd = [None, [0.0, 0.0, 0.0], [float("nan"), 1.0, 0.0], [1.0, None, 0.0], [1.0, 0.0], [0.0, 1.0, 0.0], near[0]]
    vectors = spark.createDataFrame(list(enumerate([*near, *odd])), "vec_id long, v array<double>")
    rows = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.linked_vectors(vectors, "vec_id", "v").collect()}
    assert rows == {i: (5, 0) for i in [0, 1, 2, 3, 4, 11]} | {i: (0, i) for i in range(5, 11)}
    assert vector_links.linked_vectors(vectors.limit(0), "vec_id", "v").count() == 0


def test_linked_vectors_with_null_and_repeated_keys(spark):
    rows = [(None, [1.0, 0.0]), (3, [1.0, 0.01]), (3, [0.0, 1.0]), (7, [0.01, 1.0]), (None, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<float>")
    found = [tuple(row) for row in vector_links.linked_vectors(vectors, "vec_id", "v").collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 3), (3, 1, 3), (3, 1, 3), (7, 1, 3), (None, 0, None)], key=str)


@pytest.mark.parametrize("count", [1500, 6000])
def test_links_of_a_dense_group_equal_brute_force(spark, count):
    random = np.random.default_rng(4)
    rows = random.normal(size=(count, 64))
    rows[::3] = random.normal(size=64) + 0.3 * rows[::3]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (rows @ rows.T >= 0.9).sum(axis=1) - 1
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, v array<double>")
    found = dict(vector_links.linked_vectors(vectors, "vec_id", "v").select("vec_id", "n_links").collect())
    assert expected.sum() > count and sum(found.values()) <= expected.sum()
    assert sum(found.values()) >= 0.99 * expected.sum()


def test_cut_is_the_cheapest_labelling():
    chooser = random.Random(3)
    for _ in range(200):
        size = chooser.randint(1, 7)
        costs = [(chooser.choice([0, 0.3, 1, 2.2]), chooser.choice([0, 0.4, 1.1, 3])) for _ in range(size)]
        edges = [(i, j, 0.5) for i, j in itertools.combinations(range(size), 2) if chooser.random() < 0.4]

        def cost(kept):
            own = sum(drop if keep else stay for keep, (stay, drop) in zip(kept, costs))
            return own + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(map(cost, itertools.product([False, True], repeat=size)))
        assert cost(main_text.smallest_cut(costs, edges)) == pytest.approx(best)


def test_main_text_leaves_boilerplate_out():
    page = (
        "<title>T</title><nav><a>Home</a></nav><article><h1>A &amp; b</h1><p>Some  words<br>here.<p>Ok."
        "<div class=ad>Buy</div></article><div class=comments><p>A long comment by a reader of this page</p></div>"
    )
    assert main_text.main_text(page) == "A & b\n\nSome words here.\n\nOk."
    assert main_text.main_text("") == ""


@pytest.mark.parametrize("value", ["data:image/png;base64," + "iVBORw0K" * 2500, "<p class='menu'>a > b</p>" * 800])
def test_long_attributes_are_no_text(value):
    page = f'<article><div data-x="{value}"><p>Some words here.</p></div><p>More of them.</p></article>'
    assert main_text.main_text(page) == "Some words here.\n\nMore of them."


def test_unclosed_quotes_and_tags_stay_local():
    assert main_text.main_text('<article><p>One.</p><p class="x>Two.</p><p>a <b and c</p></article>') == "One.\n\nTwo.\n\na <b and c"
    assert len(main_text.page_blocks('<a "<a" ="' * 100_000)) == 1


@pytest.mark.parametrize("opening", ['body class="has-sidebar"', 'article class="post no-sidebar"', 'div class="page with-left-sidebar"', 'main id="header-main"'])
def test_names_of_the_whole_page_do_not_drop_it(opening):
    words = "This article is long enough to be kept as the main text of its page by any measure there is."
    page = f"<{opening}><p>{words}</p><div class='sidebar'><p>{words} Not.</p></div></{opening.split()[0]}>"
    assert main_text.main_text(page) == words


def test_toxicity_finds_disguised_insults():
    chooser = random.Random(1)
    words = ["river", "stone", "green", "letter", "window", "garden", "music", "paper", "silver", "winter"]
    clean = [" ".join(chooser.choices(words, k=12)) + f" n{i}" for i in range(150)]
    toxic = [t + " " + chooser.choice(["idiot", "moron"]) for t in clean[:60]]
    model = toxicity.train([(toxicity.text_words(t), label) for label, texts in enumerate((clean[60:], toxic)) for t in texts])
    worst = lambda text: model.score(toxicity.score_words(model.table, sorted(toxicity.text_words(text))).max())
    assert min(map(worst, ["green idiot", "i d i o t", "i.d.i.o.t", "mor-on"])) > 0.7 > worst("silver garden music")


def test_toxicity_learns_from_labels_by_key(spark):
    # Made-up sentences; keys repeat, lack a label or a text, or stand only among the labels.
    texts = [(i, f"green river n{i}" + " idiot" * (i % 2)) for i in range(40)]
    docs = spark.createDataFrame([*texts, *texts[:5], (90, None), (None, "x"), (91, "idiot")], "id long, body string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (1, 0), (90, 1), (None, 1), (91, None), (99, 1)], "id long, bad int")
    model = toxicity.train_on(docs.withColumn("toxic", F.lit("?")), labels, "id", "body", "bad")
    scored = docs.select("id", toxicity.toxicity_score(model, F.col("body")).alias("s")).where("id < 40").collect()
    assert all((row.s >= 0.7) == (row.id % 2 == 1) for row in scored)
    unlabelled = toxicity.train_on(docs, labels.limit(0), "id", "body", "bad")
    assert unlabelled.score(0.0) == pytest.approx(0.5)


def test_licences_differ_by_version_and_variant(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    header = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
        "\n# License as published by the Free Software Foundation; either version {}\n# of the License, or (at your option) any later version.\n"
    )
    binary = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that\n"
    expected = [
        *((form.format(*kind), name) for form in (gnu, header) for kind, name in {
            ("", "2"): "GPL-2.0", ("", "3"): "GPL-3.0", ("Lesser ", "2.1"): "LGPL-2.1", ("Lesser ", "3"): "LGPL-3.0",
            ("Affero ", "3"): "AGPL-3.0", ("Library ", "2"): "LGPL-2.0", ("", "4"): None}.items()),
        ("Licensed under the Apache\nLicense, Version 2.0", "Apache-2.0"), ("Licensed under the Apache License, Version 1.1.", None),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under LGPL 3.0.", "LGPL-3.0"),
        (binary, "BSD-2-Clause"), (binary + "may not be used to endorse or promote products", "BSD-3-Clause"),
        ("ISC License", "ISC"), ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ]
    prose = [(f"p{i}", "the work of a person is to use this and it with or under any that by at in") for i in range(200)]
    rows = [(f"{i}/x.txt", text) for i, (text, _) in enumerate(expected)]
    found = licenses.file_licenses(spark.createDataFrame(rows + prose, "path string, text string"))
    names = {r.path: r.license for r in found.where("path like '%/%'").collect()}
    assert [(text, names[f"{i}/x.txt"]) for i, (text, _) in enumerate(expected)] == expected


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "The MIT License"), ("a/x.py", "code"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/b/c/y.py", "code"), ("z/own.py", "x\nLicensed under CC BY-NC 4.0.\ny"), ("z/none.py", None)]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {
        "a/LICENSE": "MIT", "a/x.py": "MIT", "a/b/COPYING": "Apache-2.0", "a/b/c/y.py": "Apache-2.0",
        "z/own.py": "CC-BY-NC-4.0", "z/none.py": None,
    }


@pytest.mark.parametrize("opening", ['header class="entry-header"', 'div class="post-header"', 'div class="header"'])
def test_titles_of_articles_stay(opening):
    page = (
        f"<div class='main-header'><p>Site name</p></div><article><{opening}><h1>A title</h1></{opening.split()[0]}>"
        "<p>The text of this article is a good deal longer than its title, as it should be.</p></article>"
    )
    assert main_text.main_text(page).startswith("A title\n\nThe text")


@pytest.mark.parametrize("piece", ["<script ", "<!", "<!--", "<style>a ", "<a b='", "<"])
def test_unfinished_markup_of_a_megabyte_takes_seconds(piece):
    started = time.monotonic()
    main_text.main_text("<p>One.</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("piece", ["eyJ", "eyJ.", "password ", "-----BEGIN ", "AKIA", "token=", "0"])
def test_secrets_of_a_megabyte_take_seconds(piece):
    started = time.monotonic()
    spans = secrets.secret_candidates(piece * (1_000_000 // len(piece)))
    secrets.redact("x" * 1_000_000, [(start, end) for _, start, end, _ in spans])
    assert time.monotonic() - started < 20


def test_secrets_are_masked_in_their_own_row(spark):
    # Made-up credentials under null and repeated keys, and columns named like the helpers.
    rows = [(None, "a password=Zk29vQpw81x"), (None, "token: Pq82mZx01Lr end"), (1, "x"), (1, "yy secret=Wq71nBv33Tz"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' source", "'l' lang", "1 secret_row", "2 n_chars")
    masked = secrets.mask_owned(docs, "text", "source", "lang")
    assert masked.columns == docs.columns
    assert sorted((repr(r.doc_id), repr(r.text)) for r in masked.collect()) == sorted(
        [("None", "'a [secret]'"), ("None", "'[secret] end'"), ("1", "'x'"), ("1", "'yy [secret]'"), ("1", "None")]
    )


def test_texts_are_scanned_once_to_filter_on_their_secrets(spark, capsys):
    docs = spark.createDataFrame([("x",)], "text string")
    docs.withColumn("spans", secrets.secret_spans(F.col("text"))).where(F.size("spans") > 0).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rows_with_one_key_stay_or_go_together(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, item), (1, "a b"), (1, item), (2, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [2]
    copies = spark.createDataFrame([(None, item), (4, item), (4, item), (None, "a lone text here")], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(copies).collect()]
    assert kept.count((4, item)) == 2 and (None, "a lone text here") in kept


def test_spdx_headers_and_clauses_name_the_licence(spark):
    rows = [
        ("p/LICENSE", "MIT License"), ("p/a.py", "# SPDX-License-Identifier: Apache-2.0"), ("p/b.py", "print()"),
        ("q/README", "This project is licensed under the MIT License - see the LICENSE file for details"),
        ("q/c.py", "// spdx-license-identifier: gpl-3.0-or-later"), ("q/d.py", "SPDX-License-Identifier: Zlib"),
    ]
    prose = [(str(i), "the see for file details this project under print") for i in range(50)]
    found = licenses.file_licenses(spark.createDataFrame(rows + prose, "path string, text string"))
    names = {r.path: r.license for r in found.where("path like '%/%'").collect()}
    assert names == {"p/LICENSE": "MIT", "p/a.py": "Apache-2.0", "p/b.py": "MIT", "q/README": "MIT", "q/c.py": "GPL-3.0", "q/d.py": "Zlib"}


def test_licence_notices_match_however_they_are_wrapped(spark):
    mozilla = licenses.NOTICES["MPL-2.0"][1]
    long_line = "Some words about this module that have nothing to do with terms. " * 8
    rows = [
        ("words", "\n".join(mozilla.split())),
        ("comment", "\n".join(f"# {word}" for word in mozilla.split())),
        ("behind", long_line + "\n" + mozilla.replace(" terms", "\nterms") + "\n" + long_line),
        ("within", long_line + mozilla + " " + long_line),
    ]
    prose = [(f"prose{i}", "The weather was fine and the road was long.") for i in range(30)]
    found = licenses.file_licenses(spark.createDataFrame(rows + prose, "path string, text string"))
    assert {r.path: r.license for r in found.where("license is not null").collect()} == {name: "MPL-2.0" for name, _ in rows}
