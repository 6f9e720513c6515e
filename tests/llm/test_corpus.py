"""The corpus operators against plain calculations on small rows made up for these tests."""

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changefold.llm import html_text, license_scan, mixing, near_dedup, quality_rules, sharding, url_filter, vector_search
from changefold.llm.sentencepiece import Codec, encode_documents
from changefold.llm.token_files import describe_token_files, pack, unpack, write_token_files

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(rng, n, size=60):
    return " ".join(rng.choice(["ba", "Lo", "mi", "ra.", "tu", "sen", "kor", "é", "99"]) + rng.choice(["", "na", "li", "do"]) for _ in range(n or size))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, odd signs, copies, near copies and a long one."""
    rng = random.Random(3)
    base = [invented(rng, 200) for _ in range(6)]
    near = [re.sub(r"^\S+ \S+", "other words", b) for b in base[:4]]
    odd = [None, "", " \t\n", "one", "Two words", "a\x1cb\u00a0c d\u2028e", "日本語 ﬁ ½ \x00 \U0001F9D0 <s> <|endoftext|>", "▁ ▁▁x  y", "\n\na\n", "aaaa" * 400]
    return odd + base + near + [base[0], base[0].upper(), base[1] + " end", invented(rng, 30_000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 6 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[10], (None, "no id", None, None, None)], DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_mix_reaches_targets(documents, spark, nothing):
    rows = [(i, invented(random.Random(i), 20 + i % 9), "en", ["a", "b", "c", None][min(3, i % 9)], 0) for i in range(900)]
    got = mixing.mixed_sizes(spark.createDataFrame(rows, DOCUMENT)).collect()
    by = collections.defaultdict(list)
    for r in got:
        assert r.size == len(words_of(rows[r.doc_id][1])) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        by[r.source].append(r)
    total = sum(r.size for r in got)
    assert sum(v[0].target for v in by.values()) == pytest.approx(total)
    full = {s: 3 * v[0].source_size for s, v in by.items()}
    share = {s: by[s][0].target / w for s, w in zip(["a", "b", "c", None], [1, 2, 3, 1])}
    open_shares = [share[s] for s in share if by[s][0].target < full[s] - 1e-6]
    assert max(open_shares) == pytest.approx(min(open_shares))
    assert all(abs(sum(r.taken for r in v) - v[0].target) <= 30 for v in by.values())
    assert mixing.mixed_sizes(documents).count() == documents.count()
    assert mixing.mixed_sizes(nothing).count() == mixing.mix_documents(nothing).count() == 0
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    wanted = mixing.mixed_sizes(documents).agg(F.sum("copies")).first()[0]
    assert mixed.count() == wanted


def test_url_rules_and_model(spark):
    urls = [f"https://{h}.{d}/{p}/{i}" for i in range(60) for h, d, p in (("good", "example.com", "de"), ("pills", "example.net", "fr"))]
    odd = [None, "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?q#f", "http://a.com?x", "http://notexample.com/en/", "x://É.net/es/", "http://good.example.org/de/1", "http://pills.example.org/fr/2"]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls + odd], "url string"), rules).collect()
    got = {r.url: r for r in rows}
    assert (got[None].host, got[None].path, got[None].rule) == ("", "", None)
    assert (got[odd[3]].host, got[odd[3]].path, got[odd[3]].rule) == ("www.example.com", "/en/x", "www.example.com/en/")
    assert got["http://a.com?x"].rule is None and got["http://notexample.com/en/"].rule == "com/"
    assert got["x://É.net/es/"].host == "É.net" and got["x://É.net/es/"].rule == "net/es/"
    assert got[odd[-2]].verdict == "allow" and got[odd[-1]].verdict == "block"
    learned = [r for r in rows if r.rule]
    assert sum((r.score > 0) == (rules[r.rule] == "allow") for r in learned) > 0.95 * len(learned)
    # The same path on hosts of both kinds: what the rules name decides nothing.
    more = [f"https://{h}.example.org/{p}/{i}" for i in range(20) for h in ("good", "pills") for p in ("de", "fr", "en")]
    judged = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls + more], "url string"), rules).filter("rule is null").collect()
    assert all((r.verdict == "allow") == ("good" in r.host) for r in judged) and len(judged) == len(more)
    empty = url_filter.filter_urls(spark.createDataFrame([], "url string"), rules)
    assert empty.count() == 0


def test_shards_are_even_and_places_gapless(documents, tmp_path, nothing):
    got = sharding.shard_documents(documents, str(tmp_path / "map")).collect()
    assert len(got) == documents.count()
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    text = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert all(r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in got)
    assert sharding.shard_documents(nothing, str(tmp_path / "none")).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = {s: 1000 + s % 37 for s in range(4096)}
    first = sharding.deal_slots(sizes, 8)
    grown = sharding.rebalance(first, sizes, 9)
    loads = collections.Counter()
    for slot, shard in enumerate(grown):
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) < 1100
    assert all(b == 8 for a, b in zip(first, grown) if a != b)


def test_later_calls_edit_the_slot_map(spark, tmp_path):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    shard_of = []
    for shards in (4, 4, 5, 3):
        rows = sharding.shard_documents(docs, str(tmp_path / "map"), shards).collect()
        assert {r.shard for r in rows} == set(range(shards))
        shard_of.append({r.doc_id: r.shard for r in rows})
    first, same, grown, fewer = shard_of
    assert first == same and sum(grown[i] != same[i] for i in same) < 200
    assert sum(fewer[i] == grown[i] for i in grown if grown[i] < 3) > 300
    assert sharding.newest_version(spark, str(tmp_path / "map")) == 4


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 70_001):
        ids = np.concatenate([rng.integers(0, 2**32, n // 2), rng.zipf(1.3, n - n // 2) % 50_000]).astype("<u4")
        assert (unpack(*pack(ids), n) == ids).all()


def test_token_files_hold_what_the_library_gives(documents, spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents, path, str(tmp_path / "ids"))
    got = describe_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, found in zip(rows, got, strict=True):
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_equal_the_library(documents, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = Codec(path)
    for text in filter(None, texts):
        ids = codec.encode(text).tolist()
        assert ids == codec.model.encode(text) and codec.decode(ids) == codec.model.decode(ids)
    for row in encode_documents(documents, path).collect():
        assert row.ids == codec.model.encode(next((t for i, t in enumerate(texts) if i == row.doc_id), "no id") or "")
    assert encode_documents(nothing, path).count() == 0


def test_top_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-40, 40, 6)]) for i in range(1500)]
    rows += [rows[50], (None, [90.0] * 6), (1600, None), (1650, []), (1700, [1.0, None]), (1750, [float("nan")]), (1800, [3.0])]
    got = vector_search.top_neighbours(spark.createDataFrame(rows, "vec_id long, values array<double>"), F.col("vec_id") % 50 == 0)
    real = [(i, v + [0.0] * (6 - len(v))) for i, v in rows if v and all(x is not None and x == x for x in v)]
    want = []
    for n, (i, v) in enumerate(real):
        if i is not None and i % 50 == 0:
            others = sorted((-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for m, (j, w) in enumerate(real) if m != n)
            want += [(i, k + 1, None if none else j, int(-s)) for k, (s, none, j) in enumerate(others[:5])]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_license_phrases_and_names(spark):
    odd = {1: None, 2: "", 3: "CC-BY cc by, ALL rights\nreserved", 4: "Licensed under the Apache License, Version 2.0.", 5: "accby rights reserved",
           6: "the GNU General Public License, version 3. Released under the MIT License.", 7: "Licensed under CC BY-NC 4.0.", 8: "Released under the GPLv2 or later."}
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(odd.items()), "doc_id long, text string")).collect()}
    assert [(p.label, p.first) for p in got[3].phrases] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)] and got[3].n_words == 7
    assert got[1].n_words == 0 and got[1].phrases == got[1].detections == got[5].phrases == []
    assert [d.label for d in got[4].detections] == ["apache-2.0"]
    assert {d.label for d in got[6].detections} == {"gpl-3.0", "mit"}
    assert [(d.label, d.first, d.last) for d in got[8].detections] == [("gpl-2.0", 0, 5)]
    assert [(d.label, d.first, d.last) for d in got[7].detections] == [("cc-by-nc", 0, 6)]


def texts_of(pattern):
    """Texts that match a pattern: all its choices, with each repeated part left out, once and twice if it may be."""

    def expand(tokens):
        found = [""]
        for kind, value in tokens:
            match str(kind):
                case "LITERAL":
                    more = [chr(value)]
                case "IN":
                    more = ["1" if str(value[0][1]).endswith("DIGIT") else "a" if str(value[0][0]) == "CATEGORY" else chr(value[0][1])]
                case "BRANCH":
                    more = [t for branch in value[1] for t in expand(branch)]
                case "SUBPATTERN":
                    more = expand(value[3])
                case "MAX_REPEAT":
                    part = expand(value[2])
                    more = [t * n for n in sorted({value[0], min(value[1], value[0] + 1)}) for t in (part if n else [""])]
                case "ASSERT" | "ASSERT_NOT":
                    more = [""]
            found = [a + b for a in found for b in more]
        return found

    return expand(re._parser.parse(pattern))


def test_license_keywords_are_in_all_that_their_rules_match(spark):
    for r in spark.range(1).select(F.inline(license_scan.rules())).collect():
        for text in texts_of(r.lead + r.pattern):
            assert f" {r.keyword}" in text and (any(t in text for t in license_scan.TRIGGERS) or re.search(license_scan.SHORT_TRIGGERS, text)), (r.label, text)


def test_other_names_of_licenses(spark):
    clauses = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Keep this. "
    named = {
        "GNU Library General Public License version 2": "lgpl-2.1", "Expat License": "mit", "Apache License": "apache",
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0", "SPDX-License-Identifier: EPL-2.0": "epl-2.0", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit", "SPDX-License-Identifier: MIT OR ISC OR Zlib": "isc,mit,zlib",
        "This file is MPL-2.0.": "mpl-2.0", "(EPL-2.0)": "epl-2.0", "Licensed under MIT": "mit", "It is MIT-licensed.": "mit", "license: ISC": "isc",
        '"license": "MIT"': "mit", "Licensed under the GPL.": "gpl", "Licensed under Apache 2.0 or MIT": "apache-2.0,mit", "BSD 3-Clause License": "bsd-3-clause",
        "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2.0",
        "Permission is hereby granted, free of charge": "mit", "Redistribution and use in source and binary forms": "bsd",
        clauses + "THIS SOFTWARE IS PROVIDED": "bsd-2-clause", clauses + "3. Neither the name of": "bsd-3-clause", clauses + "3. All advertising materials": "bsd-4-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided": "isc",
        "Altered source versions must be plainly marked as such": "zlib", "This is free and unencumbered software released into the public domain.": "unlicense",
        "Simple examples at MIT, with ruby and php": "",
    }
    got = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in named], "text string")).collect()
    assert {r.text: ",".join(sorted({d.label for d in r.detections})) for r in got} == named


def test_license_detections_match_brute_force(spark):
    """Every rule at every word, and every detection compared with all others, on made-up texts."""
    rng = random.Random(4)
    vocabulary = "mit license licensed under the apache 2 0 bsd 3 clause gnu general public gpl v2 or and version isc cc by sa 4 all rights reserved word".split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (0, 1, 5, 40, 300, 300)] + ["MIT license, " * 200]
    rules = [(r.label, re.compile(f"({r.lead})({r.pattern})"), r.priority, f" {r.keyword}") for r in spark.range(1).select(F.inline(license_scan.rules())).collect()]
    got = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = f" {' '.join(re.findall('[0-9a-z]+', row.text.lower()))} "
        found = []
        for at, start in enumerate(m.start() for m in re.finditer(" (?=.)", words)):
            for label, rule, priority, keyword in rules:
                if keyword in words and (m := rule.match(words, start)):
                    found.append((label, at + m[1].count(" "), at + m[0].count(" ") - 1, priority))
        spans = {d[1:] for d in found}
        open_ones = {(a, b, p) for a, b, p in spans if not any(x <= a and y >= b and (y - x > b - a or q > p) for x, y, q in spans)}
        assert sorted((d.label, d.first, d.last, d.priority) for d in row.detections) == sorted(d for d in found if d[1:] in open_ones)


def test_long_text_full_of_license_names(spark):
    repeats = 50_000
    row = license_scan.scan_licenses(spark.createDataFrame([("MIT license. " * repeats,)], "text string")).select("n_words", F.size("detections").alias("n")).first()
    assert row.n_words == 2 * repeats and row.n >= repeats


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Site name</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p><b>First   text,<br>second&nbsp;line.<p>Next one is a longer sentence.</p><div class="ad">Buy it now.</div>
<ul><li>item</li><li>other</li></ul><form><label>Mail</label><input name=q></form><section id="comments"><p>I like this a lot, thanks.</p></section></article>
<aside>Also read this.</aside><footer>&copy; all</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"u{i}", PAGE) for i in range(5)] + [(7, None, None), (8, "u", ""), (9, "v", "<p>Only a plain sentence stands here, without any other marks.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_weights(pages)).collect()}
    assert got[0] == "A & B\n\nFirst text, second line.\n\nNext one is a longer sentence.\n\nitem\n\nother"
    assert got[7] == got[8] == "" and got[9].startswith("Only a plain")
    none = pages.limit(0)
    assert html_text.extract_text(none, html_text.fit_weights(none)).count() == 0


@pytest.mark.parametrize("before, after", [
    ("<body class='no-sidebar right-sidebar sidebar-first skin-vector-search-vue sidebar'>", "</body>"),
    ("<html class=search><body>", ""),
    ("<form id=aspnetForm><div class=widget>", "</div></form>"),
    ("<head><meta charset=utf-8><title>T</title><body>", "</body>"),
    ("<head><title>T</title>\n<div>", "</div>"),
    ("<main><div class='sidebar'>", "</div></main>"),
    ("<svg/><svg class='a>b' />", ""),
    ("<svg-icon></svg-icon>", ""),
])
def test_articles_inside_marked_elements_are_main_text(before, after):
    page = f"{before}<nav>Menu</nav><article><h1>Title</h1><p>The first text.</p><div id=comments><article>I like it.</article></div></article>{after}<footer>End</footer>"
    assert [(b.text, b.main and not b.aside) for b in html_text.page_blocks(page)] == [
        ("Menu", False), ("Title", True), ("The first text.", True), ("I like it.", False), ("End", False)
    ]


def test_pages_without_article_elements():
    page = "<form><div class='no-sidebar'><p>A long text that makes up most of the page.</p></div><div class='site-footer'>End</div></form><div class='related-posts'><article>More</article></div>"
    assert [b.aside for b in html_text.page_blocks(page)] == [False, True, True]


def test_minimum_cut_is_minimal():
    rng = random.Random(5)
    for _ in range(40):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1.5)) for a in range(n) for b in range(a) if rng.random() < 0.6]

        def cost(labels):
            return sum(abs(s) for s, c in zip(scores, labels) if (s > 0) != c) + sum(w for a, b, w in edges if labels[a] != labels[b])

        least = min(cost([bool(i >> k & 1) for k in range(n)]) for i in range(2**n))
        assert cost(html_text.content_side(scores, edges)) == pytest.approx(least)


def test_long_pages_take_little_time():
    rng = random.Random(6)
    parts = [f"<p>{invented(rng, 30)}</p>" if i % 50 < 30 else f"<li><a href='#'>{invented(rng, 2)}</a></li>" for i in range(50_000)]
    weights = {"main": 1.0, "aside": -3.0, **{t: rng.uniform(-1, 1) for b in html_text.page_blocks("".join(parts[:100])) for t in b.traits()}}
    start = time.monotonic()
    html_text.main_text("<body>" + "".join(parts) + "</body>", weights)
    assert time.monotonic() - start < 20


def test_word_statistics_and_line_model(documents, spark, texts, nothing):
    rng = random.Random(8)
    # Made-up junk: signs after every word, or cells between bars.
    junk = [" ".join(w + rng.choice(["***", "###"]) for w in invented(rng, 80).split()) if i % 2 else " | ".join(invented(rng, 80).split()) for i in range(40)]
    fine = ["\n".join(invented(rng, 40) + "." for _ in range(3)) for _ in range(40)]
    train = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(junk + fine)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(0, 80, 2)] + [(3, 0), (5, 0)], "doc_id long, quality int")
    model = quality_rules.train_line_model(train, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.rate_documents(train, model).collect()}
    assert sum(kept[i] == (i >= 40) for i in kept) >= 78
    for r in quality_rules.rate_documents(documents, quality_rules.KEEP_ALL).collect():
        words = words_of(r.text)
        grams = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 100 * len(repeated) <= 50 * len(words))
    assert quality_rules.rate_documents(nothing, quality_rules.train_line_model(nothing, labels)).count() == 0


def linked_groups(rows, words, similarity):
    """Smallest id reached over all pairs of rows, by plain set comparison."""
    sets = []
    for i, t in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for (i, _), s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("words, similarity", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, texts, words, similarity, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)  # so that the large group is split
    rng = random.Random(9)
    base = invented(rng, 300).split()
    rows = [(i, t) for i, t in enumerate(texts)]
    for i in range(60):  # made-up near copies, some linked only through others
        copy = list(base)
        for at in rng.sample(range(300), rng.randint(0, 9)):
            copy[at] = f"x{i}"
        rows.append((100 + i, " ".join(copy)))
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENT)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(df, words, similarity).collect()}
    assert got == linked_groups(rows, words, similarity)


def test_large_groups_are_compared_in_linear_work(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    sets = [np.unique(np.append(np.arange(100, dtype=np.uint64), np.uint64(1000 + i))) for i in range(640)]
    copies = []
    real = near_dedup.links_in_tasks
    monkeypatch.setattr(near_dedup, "links_in_tasks", lambda dealt, similarity: copies.append(dealt.count()) or real(dealt, similarity))
    for n in (320, 640):
        members = spark.createDataFrame([(1, i, sets[i].tobytes()) for i in range(n)], "component long, node long, shingles binary").withColumn("node", F.xxhash64("node"))
        copies.clear()
        groups = near_dedup.connected_components(near_dedup.confirmed_links(members, 85))
        assert groups.count() == n and groups.select("component").distinct().count() == 1
        assert sum(copies) < 5 * n  # all pairs of blocks would take 20 and 40 copies of each


def test_one_document_of_each_group_stays(documents, nothing):
    left = near_dedup.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    ids = [r.doc_id for r in left.collect()]
    assert len(ids) == len(set(ids)) and 10 in ids and 20 not in ids and None in ids
    assert near_dedup.drop_near_duplicates(nothing).count() == 0


#: Columns that a table may have besides its own, named like those that operators add or use.
CLASHING = ["Kept", "n_words", "size", "draw", "copies", "copy", "range", "words", "all", "phrases", "model", "grams", "rule", "component", "node", "quality"]


def with_clashing(df):
    return df.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def test_stages_keep_columns_with_clashing_names(spark, documents, nothing, tmp_path):
    spark.createDataFrame([(i, 1) for i in range(20)] + [(None, None), (3, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for given in (documents, nothing):
        docs = with_clashing(given)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, str(tmp_path))
            assert left.schema.names == docs.columns
            path = str(tmp_path / f"stage-{len(os.listdir(tmp_path))}")
            left.write.parquet(path)
            docs = spark.read.parquet(path)
            assert docs.filter(" or ".join(f"`{c}` is distinct from 'own {c}'" for c in CLASHING)).count() == 0
        ids = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        assert ids.count() == docs.count() and (given is nothing or docs.count() > 0)


def test_operators_keep_other_columns(spark, documents):
    scanned = license_scan.scan_licenses(with_clashing(documents))
    assert scanned.filter("words = 'own words' and all = 'own all' and n_words >= 0 and size(phrases) >= 0").count() == documents.count()
    pages = with_clashing(spark.createDataFrame([("http://a.example.com/en/",), ("http://a.net/fr/",), (None,)], "url string"))
    judged = url_filter.filter_urls(pages, {"com/": "allow", "net/fr/": "block"})
    assert [r.rule for r in judged.filter("model = 'own model' and grams = 'own grams'").orderBy("url").collect()] == [None, "com/", "net/fr/"]
    assert quality_rules.rate_documents(with_clashing(documents), quality_rules.KEEP_ALL).filter("n_words >= 50 and kept").count() > 0
