"""Corpus operators against brute-force versions on small made-up rows.

The rows hold nulls, empty and repeated texts, ties, and columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tickerlake.llm import decontaminate, licences, personal_data, quality, repeated_windows, simhash, suffixes, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, copy int, key string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: random words, copies, near copies, shared passages and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghiéß", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, item = prose(60), prose(14)
    texts: dict[int, str | None] = {n: prose(rng.randint(1, 300)) for n in range(12)}
    texts |= {12: None, 13: "", 14: " \n\t ", 15: "One", 16: "one", 17: texts[3], 18: texts[4] + " end"}
    texts |= {19: prose(30) + "\n" + shared + " " + prose(9), 20: shared, 21: prose(5) + " " + shared.upper()}
    texts |= {22: prose(20) + ", " + item.upper() + "! " + prose(3), 23: item, 24: (prose(9) + "\n") * 30}
    texts |= {25: "Licensed under the MIT License. mit", 26: "CC BY-NC 4.0", 27: "x" * 100_000, 28: prose(40_000)}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", None if k % 3 else "a", None, 7, 9, "clash") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row is repeated


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _letters(text: str | None) -> list[str]:
    low = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _covered(words: list[str], size: int, starts: list[int]) -> list[bool]:
    gone = [False] * len(words)
    for s in starts:
        gone[s : s + size] = [True] * size
    return gone


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = [w for w in re.sub("[A-Z]+", lambda m: m.group().lower(), text or "").split(" ") if w.strip()]
        words = _split(" ".join(words))
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if n else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(t) for k, t in texts.items()}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", group[r.doc_id]) for r in found)
    kept = simhash.keep_one_per_group(docs, simhash.near_duplicates(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("node_size", [4, 4096])
def test_index_links_all_close_fingerprints(spark, node_size):
    rng = random.Random(1)
    near = rng.getrandbits(64)
    values = {near ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(300)}
    values |= {rng.getrandbits(64) for _ in range(200)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, node_size).collect()
    mask = (1 << 64) - 1

    def groups(pairs):
        label = {v: v for v in values}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    close = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert groups([(r.a & mask, r.b & mask) for r in links]) == groups(close)


def test_repeated_windows(docs, texts):
    rows = [texts[r.doc_id] for r in docs.select("doc_id").collect()]
    size = 35
    counts = Counter(tuple(w[i : i + size]) for w in map(_split, rows) for i in range(len(w) - size + 1))
    for r in repeated_windows.remove_repeated_windows(docs, size).collect():
        words = _split(texts[r.doc_id])
        starts = [i for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1]
        gone = _covered(words, size, starts)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (r.n_words, r.n_removed) == (len(words), sum(gone))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert r.kept_text == (kept if any(gone) else None)


def test_shared_passages(docs, texts):
    once = docs.dropDuplicates(["doc_id"])
    size = 50
    counts = Counter(tuple(w[i : i + size]) for w in map(_split, texts.values()) for i in range(len(w) - size + 1))
    for r in suffixes.shared_passages(once, size).collect():
        words = _split(texts[r.doc_id])
        starts = [i for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1]
        found = [any(a <= i < b for a, b in r.passages) for i in range(len(words))]
        assert found == _covered(words, size, starts) and r.n_shared == sum(found)


def test_passages_around_a_common_notice(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    notice, texts = prose(45), []
    for _ in range(40):  # pairs share 15 more words before the notice
        before = prose(15)
        texts += [f"{prose(20)} {before} {notice} {prose(20)}" for _ in range(2)]
    texts += [f"{prose(35)} {notice} {prose(20)}" for _ in range(200)]
    rows = [*enumerate(texts), (200, texts[200])]  # a repeated row is the same place
    found = suffixes.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(p) for p in r.passages] == ([(20, 80)] if r.doc_id < 80 else [])


def test_benchmark_overlap(spark, docs, texts):
    items = {1: texts[23], 2: "one", 3: None, 4: "", 10: texts[20], 5: "no such words anywhere here"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows: dict[tuple, set] = {}
    for k, text in items.items():
        words = _letters(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(k))
    for r in decontaminate.benchmark_overlap(docs, benchmark).collect():
        words, hit, found = _letters(texts[r.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i : i + n])):
                    found |= owners
                    hit |= set(range(i, i + n))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, len(words), len(hit), len(found), digest, bool(hit))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_formats(spark):
    # Addresses and numbers made up for the test.
    texts = [
        None, "", "a@b.c._x@d.e x@y@z.de .@a.b", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3 0001.2.3.4 1.2.3.255",
        "4111 1111 1111 1111 4111-1111-1111-1112 12345678901234567890 4111  1111", "+1 (22) 333-4444 5 +12 +4912345678901234567",
        "é@b.de äö+49 (170) 1234567ß", "1 " * 5000, "a." * 5000 + "@b" + ".c" * 5000, "9" * 20000,
    ]
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(frame).collect():
        text = texts[r.doc_id] or ""
        short = len(text) < 10000 or r.doc_id == 7  # the plain patterns take too long on the longest run
        want = [
            (m.start(), k, m.end())
            for k, (pattern, valid) in enumerate(rules)
            for m in (re.finditer(pattern, text) if short else ())
            if valid(m.group())
        ]
        if short:
            assert [(s.start, s.kind_no, s.end) for s in r.spans] == sorted(want)
    clean = personal_data.redact(frame).orderBy("doc_id").collect()
    assert clean[0].text is None and clean[6].text == "é@b.de äö<PHONE>ß"


def test_quality_counts(docs, texts):
    refs = quality.fit_references(docs)
    for r in quality.judge_quality(docs, refs).collect():
        text = texts[r.doc_id] or ""
        words = _split(text)
        counts = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeats = sum(_covered(words, 8, [i for i in range(len(words) - 7) if counts[tuple(words[i : i + 8])] > 1]))
        lines = [line for line in text.split("\n") if _split(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 20 or 100 * repeats > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_small_languages_keep_their_clean_texts(spark):
    rng = random.Random(3)

    def prose(letters: str, n: int) -> str:  # made-up words, a few of them very common
        words = ["".join(random.Random(f"{letters}{k}").choices(letters, k=5)) for k in range(300)]
        return " ".join(rng.choices(words, [1 / (k + 1) for k in range(300)], k=n))

    rows = [(n, prose("abcdefgh", 400), "large") for n in range(100)]
    rows += [(n, prose("ijklmnop", 400), "small") for n in range(100, 130)]
    rows += [(130, prose("αβγδεζηθ", 400), "tiny"), (131, prose("qrstuvwx", 400), "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    refs = quality.fit_references(docs, smallest=0.5)
    found = quality.judge_quality(docs, refs).where("not kept").collect()
    assert [r.doc_id for r in found] == [131]  # words of no language, but labelled as one


def test_licences(docs, texts):
    phrases = {tuple(p.split()): label for p, label in licences.PHRASES.items()}
    keywords = {(r.keyword.decode().strip(), r.label) for r in licences.signature_rules()}
    assert all(any((w, label) in keywords for w in phrase) for phrase, label in phrases.items())
    for r in licences.scan_licences(docs).collect():
        words = _letters(texts[r.doc_id])
        at = [(i, v) for i in range(len(words)) for p, v in phrases.items() if tuple(words[i : i + len(p)]) == p]
        first, last = (at[0][0], at[-1][0]) if at else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), first, last)
        assert r.base_labels == ",".join(sorted({v for _, v in at}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_specific_licence_wins(spark):
    text = "Released under the GNU Lesser General Public License version 3. See gnu.org/licenses/gpl-3.0"
    found = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.labels == "gpl-3,lgpl-3" and found.score == 0.95


def test_short_licence_names_need_a_version_or_a_word_about_licensing(spark):
    expected = {
        "Served by Apache 2.4.41 on Debian": "",
        "The Apache 2 helicopters": "",
        "GPL and MIT are short names": "",
        "Licensed under Apache 2.0": "apache-2",
        "License: Apache-2.0": "apache-2",
        "Apache Licence v2": "apache-2",
        "You may use it under GPL version 3": "gpl-3",
        "GNU GPL v2 or later": "gpl-2",
        "GNU General Public License v3": "gpl-3",
        "licensed under the MPL 2.0": "mpl-2",
        "LGPL-2.1": "lgpl-2",
        "an MIT-licensed library": "mit",
        "Distributed under the terms of the LGPL.": "lgpl",
        "Released under the BSD licence": "bsd",
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.scan_licences(rows).collect()}
    assert {text: found[n] for n, text in enumerate(expected)} == expected


def test_large_key_tables_give_the_same_results(docs, spark, monkeypatch):
    items = spark.createDataFrame([("a", _texts()[23]), ("b", _texts()[20])], "item_id string, text string")

    def results():
        found = [
            decontaminate.benchmark_overlap(docs, items),
            repeated_windows.remove_repeated_windows(docs),
            suffixes.shared_passages(docs),
        ]
        return [sorted(map(str, f.collect())) for f in found]

    small = results()
    monkeypatch.setattr("tickerlake.llm.decontaminate.BROADCAST_HASHES", -1)
    monkeypatch.setattr("tickerlake.llm.anchors.BROADCAST_HASHES", -1)
    assert results() == small


def test_short_bad_texts_are_rejected(spark):
    """Held to labelled documents that pass the fixed rules."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = quality.judge_quality(docs, quality.fit_references(docs)).where("not base_failed")
    labelled = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rates = {r.quality: r.kept for r in labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[0] < 0.12 and rates[1] > 0.99


def test_licence_texts_without_a_name(spark):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. "
    )
    advertising = "3. All advertising materials mentioning features or use of this software must display this: "
    names = "Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived from this software. "
    end = "THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS''. "
    gnu = (
        "you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by\n"
        " * the Free Software Foundation; either version {1} of the License, or (at your option) any later version.\n"
        " * This program is distributed WITHOUT ANY WARRANTY. See the GNU {0}General Public License for more details.\n"
        " * You should have received a copy of the GNU {0}General Public License along with this program."
    )
    cases = [
        (bsd + end, "bsd-2-clause"),
        (bsd + names + end, "bsd-3-clause"),
        (bsd + advertising + names + end, "bsd-4-clause"),
        (bsd + end + bsd + names + end, "bsd-2-clause,bsd-3-clause"),
        ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
         'documentation files (the "Software"), to deal in the Software without restriction', "mit"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
         "granted, provided that the above copyright notice appear in all copies.", "isc"),
        (gnu.format("", 2), "gpl-2"),
        (gnu.format("", 3), "gpl-3"),
        (gnu.format("Lesser ", 2.1), "lgpl-2"),
        (gnu.format("Affero ", 3), "agpl-3"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License", "cc-by-nc-sa"),
        ("Permission to use the hall is hereby granted; redistribution of seats is up to you.", ""),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {n: labels for n, (_, labels) in enumerate(cases)}


def test_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/x": ("", "", None, "allow"),
        "http://A.Example.com/en/1?q#f": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://x.net/ES/": ("x.net", "/ES/", None, "allow"),
        "http://my-casino.org?u=http://y.com/": ("my-casino.org", "", None, "block"),
        "http://occasinos.org/": ("occasinos.org", "/", None, "allow"),
    }
    rows = [(k, u, "clash") for k, u in enumerate(cases)]
    found = url_filter.judge_urls(spark.createDataFrame([*rows, rows[2]], "page_id long, url string, host string"))
    found = found.collect()
    assert len(found) == len(rows) + 1
    assert all(tuple(r)[1:] == list(cases.values())[r.page_id] for r in found)


def test_thousands_of_wildcard_rules(spark):
    rng = random.Random(11)
    words = [f"w{n}" for n in range(60)] + ["Ads", "shop", "a", "\\E", "q\u212a", "(x", "é"]
    word = lambda: rng.choice(words)
    address = lambda: f"{word()}.{word()}.net" + "".join(f"/{word()}" for _ in range(rng.randint(0, 4)))
    addresses = [address() for _ in range(300)] + ["w1.net", "w1.net", ""]
    rules = {("*", "allow"), ("*.net/ads*", "block"), ("*.net/ads*", "allow"), ("w1.net", "block"), (None, "block"), ("w2*", None)}
    while len(rules) < 3000:
        text = address()
        for _ in range(rng.randint(0, 3)):
            a, b = sorted(rng.choices(range(len(text) + 1), k=2))
            text = text[:a] + "*" + text[b:]
        rules.add((text, rng.choice(["allow", "block"])))

    compiled = [
        (len(rule), rule, verdict, re.compile(".*".join(map(re.escape, rule.split("*"))), re.I | re.S | re.A))
        for rule, verdict in rules
        if rule is not None and verdict
    ]
    pages = spark.createDataFrame([(n, f"http://{a}?x") for n, a in enumerate(addresses)], "page_id long, url string")
    table = spark.createDataFrame(list(rules), "rule string, verdict string")
    found = url_filter.judge_urls(pages, site_rules=[], blocked_terms=["w3"], wildcards=table).collect()
    assert len(found) == len(addresses) and len({r.rule for r in found}) > 20
    for r in found:
        fits = [rule[:3] for rule in compiled if rule[3].fullmatch(r.host + r.path)]
        assert (r.rule, r.verdict) == max(fits)[1:]
