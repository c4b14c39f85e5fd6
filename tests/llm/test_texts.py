"""Operators that look at one text at a time: plain versions, round trips and held-out accuracy."""

import os
import random
import re
import struct
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe, decontamination, language, licenses, page_text, personal_data, secrets, toxicity
from cartwheel.llm.texts import read

ODD = [(1, None), (2, ""), (None, "  "), (3, "x" * 50_000)]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_secrets(spark):
    # all credentials here are made up for the test
    body = "a1B2" * 7 + "zz"
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secrets._BASE62[digit] + check
    text = f"é Password = 'hunter2hunter2' AKIA{'Q' * 12} akia {'0af' * 11} token:abc ghp_{body}{check} ghp_{body}000000"
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(docs(spark, [(9, text), *ODD])).collect()}
    assert found[9] == [("assign", "Password = 'hunter2hunter2"), ("access", "AKIA" + "Q" * 12), ("hex", "0af" * 11), ("checked", f"ghp_{body}{check}")]
    assert found[1] == found[2] == found[3] == found[None] == []


def test_secret_patterns_find_what_a_full_search_finds():
    rng, scanner = random.Random(1), secrets.SecretScanner()
    parts = ["token", "secret", "=", ":", " ", "AKIA", "api_key", "0123abcd", "ABCDEFGH", "deadbeef", "é", "_", '"', "İ"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        plain = {(k, m.start(), m.end()) for k, (p, least) in secrets.PATTERNS.items() if k != "checked" for m in re.finditer(p, text, re.ASCII) if len(m[1]) >= least}
        assert set(scanner.scan(text)) == plain


def test_licenses(spark):
    rows = [(1, "Some words. Released under the MIT License. More words."), (2, "The license of this text is open."), *ODD[1:]]
    rows.append((5, "a b c " * 300 + next(text for _, text in licenses.NOTICES if text.startswith("Permission is hereby"))))
    found = sorted((r.doc_id, r.license, r.contained) for r in licenses.find_licenses(spark, docs(spark, rows)).collect())
    assert found == [(1, "MIT", 1.0), (5, "MIT", 1.0)]


def test_short_notices_and_tags(spark):
    filler, texts = "some other words here ", {}
    for license in licenses._TAGGED:
        texts[f"{filler * 9}// SPDX-License-Identifier: {license}\n{filler * 5}"] = {license}
    texts |= {f"{filler}It is available under the MIT license.": {"MIT"}, "Eclipse Public License - v 2.0": {"EPL-2.0"}, "SPDX-License-Identifier: GPL-3.0-or-later": {"GPL-3.0"},
              "SPDX-License-Identifier: Other-1.0": set(), "under the license of MIT": set()}
    rows = list(enumerate(texts))
    found = {i: set() for i, _ in rows}
    for r in licenses.find_licenses(spark, docs(spark, rows)).collect():
        found[r.doc_id].add(r.license)
    assert {text: found[i] for i, text in rows} == texts


def test_licenses_side_by_side_and_by_short_names(spark):
    zero = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    names = "Neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this software. "
    advert = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement. "
    texts = {
        f"{zero}, provided that the above copyright notice appears. {zero}. THE SOFTWARE IS PROVIDED AS IS": {"ISC", "0BSD"},
        f"{zero}, provided that the above copyright notice appears. THE SOFTWARE IS PROVIDED AS IS": {"ISC"},
        f"{bsd}3. {names} {bsd}{advert}4. {names}": {"BSD-3-Clause", "BSD-4-Clause"},
        f"{bsd}{advert}4. {names}": {"BSD-4-Clause"},
        "This tool is licensed under GPLv3.": {"GPL-3.0"}, "It was released under the AGPLv3 or later": {"AGPL-3.0"},
        "Use it under the LGPL v2.1, please": {"LGPL-2.1"}, "Compare GPLv3 with others": set(),
    }
    found = {i: set() for i in range(len(texts))}
    for r in licenses.find_licenses(spark, docs(spark, list(enumerate(texts)))).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(texts.values())


def test_standard_headers_name_only_their_own_license(spark):
    gnu = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n"
        "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n"
        "# You should have received a copy of the GNU {} Public License\n# along with this program."
    )
    redistribution = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. "
    )
    provided = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    endorse = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission. "
    )
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        "GPL-3.0": gnu.format("General", "3", "General"), "GPL-2.0": gnu.format("General", "2", "General"),
        "LGPL-3.0": gnu.format("Lesser General", "3", "Lesser General"), "LGPL-2.1": gnu.format("Lesser General", "2.1", "Lesser General"),
        "AGPL-3.0": gnu.format("Affero General", "3", "Affero General"),
        "AGPL-3.0 GPL-2.0": gnu.format("Affero General", "3", "Affero General") + gnu.format("General", "2", "General"),
        "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed",
        "BSD-2-Clause": redistribution + provided, "BSD-3-Clause": redistribution + endorse + provided,
        "BSD-2-Clause BSD-3-Clause": redistribution + provided + redistribution + endorse + provided,
        "ISC": fee + ", provided that the above copyright notice and this permission notice appear in all copies.", "0BSD": fee + ".",
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the",
        "Unlicense": "This is free and unencumbered software released into the public domain.", "CC0-1.0": "CC0: Legal Code CC0 1.0 Universal",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    }
    found = {i: set() for i in range(len(texts))}
    for row in licenses.find_licenses(spark, docs(spark, list(enumerate(texts.values())))).collect():
        found[row.doc_id].add(row.license)
    assert dict(zip(texts, found.values())) == {names: set(names.split()) for names in texts}


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=x>Home</a> <a>News</a></nav><div class='ad'>Buy this now</div>"
        "<article><h1>Head &amp; tail</h1><p>First   <b>para</b>graph of the text.<br>Next line<p>To.</article>"
        "<div id=comments><p>I disagree with all of the text above.</p></div><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<<a <b")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert found[1] == "Head & tail First paragraph of the text. Next line To."
    assert found[2] == found[3] == ""


def test_linked_sentences_belong_to_the_text_but_lists_of_teasers_do_not():
    table = np.array(page_text.LABELLED, float)
    tree = page_text.grow_tree(table[:, :-1], table[:, -1])
    said = "The mayor spoke for an hour about the bridge and then took questions from the people who had come."
    linked = f"<p><a href=x>{said}</a></p>"
    for after in (f"<p>{said}</p>", "", "<footer><a href=y>Home</a></footer>"):
        page = f"<article><p>One word.</p><p>{said}</p>{linked}{after}</article>"
        assert page_text.main_text(page, tree).count("mayor") == 2 + ("<p>" in after)
    assert page_text.main_text(f"<p>{said}</p>{linked * 4}", tree).count("mayor") == 1
    assert "More" not in page_text.main_text(f"<p>{said}</p><p><a href=x>More about the bridge</a></p><p>{said}</p>", tree)


def test_page_text_beside_links_and_layout_names():
    table, long = np.array(page_text.LABELLED, float), "Long text of the page goes on and on. " * 5
    tree, long = page_text.grow_tree(table[:, :-1], table[:, -1]), long.strip()
    pages = {
        f"<article><p>{long}</article><footer><a href=x>About us</a></footer>": long,
        f"<p>{long}<p>The end.<footer><a>About us</a></footer>": f"{long} The end.",
        f"<p>{long}</p><div><a>Next article</a></div>": long,
        f"<p>{long}<p>See <a>the report</a> for all of it.<p>{long}": f"{long} See the report for all of it. {long}",
        f"<div class='content has-sidebar'><p>{long}</div>": long,
        f"<main class=no-sidebar><p>{long}</main><div class='site-footer'>{long}</div>": long,
        f"<article id=search-engines><p>{long}</article><div id=comments><article>{long}</article></div>": long,
        f"<form class=search><article>{long}</article></form><aside><article>{long}</article></aside>": long,
        f"<svg width='3'/><p>{long}": long,
        f"<svg><path d='M0'/>hidden</svg><p>{long}": long,
        f"<p title=Bob's>{long}</p><p class=\"a\"\">{long}<p id='x>y' data-a = \"it's\">The end.": f"{long} {long} The end.",
        f"<article><p>{long}</article><div class=user-comments>{long}</div><div class='gdpr-notice'>{long}</div>": long,
        f"<div class='article-header has-comments'><p>{long}</div><!-- <p> --><p>1 < 2 and <3": f"{long} 1 < 2 and <3",
    }
    for page, text in pages.items():
        assert page_text.main_text(page, tree) == text, page


def test_broken_pages_take_time_in_proportion():
    table = np.array(page_text.LABELLED, float)
    tree = page_text.grow_tree(table[:, :-1], table[:, -1])
    for part in ('<a "', "<a x='", "<a <!", "<!-- ", "<a b='>' ", "</", "<svg/", '<p class="a b>', "<script>"):
        start = time.process_time()
        for page in (part * (1_000_000 // len(part)), part * (500_000 // len(part)) + '="\'>">'):
            page_text.main_text(page, tree)
        assert time.process_time() - start < 8, part


def test_words_have_letters_only():
    assert language.words_of("Ab² ½ 10 ① x½y É") == ["ab", "x", "y", "é"]


def test_personal_data_spans_are_ordered_by_kind(monkeypatch):
    class Silent:
        def decode(self, codes):
            return np.zeros(codes.shape, int), np.ones(codes.shape)

    # a made-up number without a plus sign, as the network would add it
    monkeypatch.setattr(personal_data.PersonalDataFinder, "_added", staticmethod(lambda text, tags, known: [("phone", 0, 12)]))
    found = personal_data.PersonalDataFinder(Silent()).find(["743 555 3824 or 10.0.0.1 or a@b.org or +1 743 555 3825"])[0]
    assert [(kind, start) for kind, start, _ in found] == [("email", 28), ("ip", 16), ("phone", 0), ("phone", 39)]


def test_encoding_equals_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, own, rng = Tokenizer.from_file(path), bpe.BytePairEncoder(path), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("abceEÉİΣς's tdmll19½中 \ń　<|>.!😀", k=rng.randint(0, 30)))
        ids = own.encode(text)
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)
    sizes = {r.doc_id: r.n_tokens for r in bpe.encoding_digests(spark, docs(spark, ODD), path).collect()}
    assert sizes[1] == sizes[2] == sizes[None] == 0 and sizes[3] > 0


def test_benchmark_leaks(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "kalimenopu" for b in "rstvwxyz"]
    items = [rng.choices(words, k=30) for _ in range(5)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(items[1])]
    rows = [
        (10, " ".join(rng.choices(words, k=900) + items[0])), (11, "Intro, " + ", ".join(edited).upper()),
        (12, " ".join(rng.choices(words, k=500))), (13, " ".join(items[2][:5])), *ODD,
    ]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_leaks(spark, docs(spark, rows), benchmark).collect()}
    assert set(found) == {(10, 0), (11, 1)} and found[10, 0] == 1.0
    kept = {r.doc_id for r in decontamination.drop_leaks(spark, docs(spark, rows), benchmark).collect()}
    assert kept == {12, 13, 1, 2, 3, None}


def test_parts_of_long_items_are_leaks_and_common_phrases_are_not(spark):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "kalimenopu" for b in "rstvwxyz" for c in "aeiou"]
    long, short = rng.choices(words, k=262), rng.choices(words, k=7)
    rest = [rng.choices(words, k=60) for _ in range(5)]
    rows = [
        (1, " ".join(rest[0] + long[-5:] + rest[1])), (2, " ".join(rest[1] + long[80:180] + rest[2])),
        (3, " ".join(rest[2] + short[:5] + rest[3])), (4, " ".join(rest[3] + short + rest[4])),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, docs(spark, rows), benchmark).collect()}
    assert found == {(2, 1), (4, 2)}


def test_alignment_matches_a_plain_one():
    rng = np.random.default_rng(1)
    pairs = [(rng.integers(0, 4, rng.integers(1, 12)).astype(np.uint64), rng.integers(0, 4, rng.integers(1, 9)).astype(np.uint64)) for _ in range(50)]
    scores, _ = decontamination.align(*map(list, zip(*pairs)))
    for (a, b), score in zip(pairs, scores):
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert score == h.max()


def test_personal_data_gradients_and_spans():
    rng, tagger = np.random.default_rng(0), personal_data.Tagger()
    codes, tags = rng.integers(0, 20, (3, 7)), rng.integers(0, 5, (3, 7))
    _, grads = tagger.gradients(codes, tags)
    for name, value in tagger.p.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        value[at] += 1e-5
        high = tagger.gradients(codes, tags)[0]
        value[at] -= 2e-5
        low = tagger.gradients(codes, tags)[0]
        value[at] += 1e-5
        assert (high - low) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3, abs=1e-6)
    # made-up addresses and numbers
    text = "a.b@c.example.org 10.0.0.1, 999.1.1.1, 4111 1111 1111 1111, +1 (743) 555-3824"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
    ]
    assert personal_data.PersonalDataFinder(tagger).find([None, "", "no data"]) == [[], [], []]


def test_fuzzy_lexicon():
    lexicon = toxicity.FuzzyLexicon(["idiot", "scum"], ["bomen"], {"idiom"})
    assert [lexicon.match(w) for w in ("idiot", "idiots", "idot", "idjot", "idiom", "scum", "scun", "bomenta", "bomxn", "")] == [2, 1, 1, 1, 0, 2, 0, 2, 0, 0]


def test_quotation_scores_lower_than_abuse():
    # made-up insults
    toxic = [f"you are {w} idiot again" for w in "one two three four five six seven eight nine ten".split()]
    model = toxicity.fit_toxicity(toxic + [t.replace("idiot", "angel") for t in toxic], np.array([1] * 10 + [0] * 10))
    direct, quoted, empty = model.scores(["what an idiot you are", 'he wrote "what an idiot" in his letter', None])
    assert direct > quoted > 0 and direct > empty


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_toxicity_on_held_out_labels(spark, data_dir):
    rows = toxicity.toxicity(spark, data_dir).join(read(spark, data_dir, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9


def test_language_on_held_out_documents(spark, data_dir):
    rows = language.language(spark, data_dir).join(read(spark, data_dir, "documents").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    model = language.fit_language(["the cat", "der hund"], ["en", "de"], ["▁the", "▁der", "t", "h", "e"])
    assert [p[0] for p in model.predict([None, "", "12 !", "the", "der"])] == ["und", "und", "und", "en", "de"]


def test_rare_languages_are_learned(spark):
    rng = random.Random(6)
    common, rare = "the house and a garden with some trees".split(), "ein haus und der garten mit vielen blumen".split()
    rows = [(i, " ".join(rng.choices(common, k=6)), "en") for i in range(20_000)] + [(i, " ".join(rng.choices(rare, k=6)), "de") for i in range(20_000, 20_008)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(corpus, os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    assert model.languages == ["de", "en"] and np.exp(model.prior[0]) < 0.001
    assert [p[0] for p in model.predict([" ".join(rare), " ".join(common)])] == ["de", "en"]
