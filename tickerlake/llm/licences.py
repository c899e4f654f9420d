"""Licence notices in texts: signature rules gated by keywords, with the more specific ones winning."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that always give their label. Each contains the keyword of a rule with the same label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Known licences: label, a word that every notice contains, the name as an expression over
# lower-case words, the words of its SPDX identifier and those of its usual web address.
LICENCES = (
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)", "0bsd", "opensource org licenses? 0bsd"),
    ("afl-3", "academic", "academic free license(?: version| v)? v?3(?: 0)?", "afl 3 0", "opensource org licenses? afl 3 0"),
    ("agpl-3", "affero", "gnu affero general public license(?: as published[a-z ]*)?(?: version| v)? v?3", "agpl 3 0", "gnu org licenses agpl 3 0"),
    ("agpl", "affero", "affero general public license", "agpl", "gnu org licenses agpl"),
    ("apache-1", "apache", "apache(?: software)? license(?: version| v)? v?1", "apache 1 [01]", "apache org licenses license 1"),
    ("apache-2", "apache", "apache(?: software)? license(?: version| v)? v?2(?: 0)?", "apache 2 0", "apache org licenses license 2 0"),
    ("artistic-1", "artistic", "artistic license(?: version| v)? v?1", "artistic 1 0", "opensource org licenses? artistic 1 0"),
    ("artistic-2", "artistic", "artistic license(?: version| v)? v?2", "artistic 2 0", "opensource org licenses? artistic 2 0"),
    ("beerware", "beer", "beer ware license", "beerware", "people freebsd org phk"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: license)?", "bsd 2 clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:modified|revised|new|3 clause|three clause) bsd(?: license)?", "bsd 3 clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd(?: license)?", "bsd 4 clause", "directory fsf org wiki license bsd 4clause"),
    ("bsd", "bsd", "bsd(?: style)? license", "bsd", "opensource org licenses? bsd"),
    ("bsl-1", "boost", "boost software license(?: version| v)?(?: 1)?", "bsl 1 0", "boost org license 1 0"),
    ("busl-1", "business", "business source license(?: version| v)?(?: 1)?", "busl 1 1", "mariadb com bsl11"),
    ("cc-by-nc-nd", "nd", "cc by nc nd", "cc by nc nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "sa", "cc by nc sa", "cc by nc sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "nc", "cc by nc", "cc by nc", "creativecommons org licenses by nc"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial", "cc by nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "nd", "cc by nd", "cc by nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "sa", "cc by sa", "cc by sa", "creativecommons org licenses by sa"),
    ("cc-by-sa", "sharealike", "creative commons attribution sharealike", "cc by sa", "creativecommons org licenses by sa"),
    ("cc-by", "creative", "creative commons attribution", "cc by", "creativecommons org licenses by"),
    ("cc-by", "cc", "cc by [1-4] [05]", "cc by", "creativecommons org licenses by"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0", "creativecommons org publicdomain zero"),
    ("cddl-1", "distribution", "common development and distribution license", "cddl 1 [01]", "opensource org licenses? cddl"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: free software)? license", "cecill 2 [01]", "cecill info licences"),
    ("cpal-1", "attribution", "common public attribution license", "cpal 1 0", "opensource org licenses? cpal"),
    ("cpl-1", "common", "common public license", "cpl 1 0", "opensource org licenses? cpl"),
    ("ecl-2", "educational", "educational community license", "ecl 2 0", "opensource org licenses? ecl"),
    ("edl-1", "eclipse", "eclipse distribution license", "edl 1 0", "eclipse org org documents edl"),
    ("epl-1", "eclipse", "eclipse public license(?: version| v)? v?1", "epl 1 0", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? v?2", "epl 2 0", "eclipse org legal epl 2 0"),
    ("eupl", "european", "european union public licen[cs]e", "eupl 1 [012]", "joinup ec europa eu [a-z ]*eupl"),
    ("fdl-1", "documentation", "gnu free documentation license", "gfdl 1 [123]", "gnu org licenses fdl"),
    ("gpl-1", "gnu", "gnu general public license(?: version| v)? v?1", "gpl 1 0", "gnu org licenses (?:old licenses )?gpl 1"),
    ("gpl-2", "gnu", "gnu general public license(?: gpl)?(?: version| v)? v?2", "gpl 2 0", "gnu org licenses (?:old licenses )?gpl 2"),
    ("gpl-3", "gnu", "gnu general public license(?: gpl)?(?: version| v)? v?3", "gpl 3 0", "gnu org licenses gpl 3"),
    ("gpl-2", "gplv2", "gplv2", "gpl 2 0", "gnu org licenses gpl 2"),
    ("gpl-3", "gplv3", "gplv3", "gpl 3 0", "gnu org licenses gpl 3"),
    ("gpl", "gnu", "gnu (?:general public license|gpl)", "gpl", "gnu org licenses gpl"),
    ("isc", "isc", "isc license", "isc", "opensource org licenses? isc"),
    ("lgpl-2", "lesser", "gnu (?:lesser|library) general public license(?: version| v)? v?2", "lgpl 2 [01]", "gnu org licenses (?:old licenses )?lgpl 2"),
    ("lgpl-3", "lesser", "gnu lesser general public license(?: version| v)? v?3", "lgpl 3 0", "gnu org licenses lgpl 3"),
    ("lgpl", "lesser", "gnu lesser general public license", "lgpl", "gnu org licenses lgpl"),
    ("lppl-1", "latex", "latex project public license", "lppl 1 3c?", "latex project org lppl"),
    ("mit", "mit", "mit(?: x11)? license", "mit", "opensource org licenses? mit"),
    ("mit", "expat", "expat license", "mit", "opensource org licenses? mit"),
    ("mpl-1", "mozilla", "mozilla public license(?: version| v)? v?1", "mpl 1 [01]", "mozilla org mpl 1"),
    ("mpl-2", "mozilla", "mozilla public license(?: version| v)? v?2", "mpl 2 0", "mozilla org mpl 2 0"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl", "opensource org licenses? ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl", "opensource org licenses? ms rl"),
    ("mulan-2", "mulan", "mulan (?:psl|permissive software license)", "mulanpsl 2 0", "license coscl org cn mulanpsl2"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source license", "ncsa", "opensource org licenses? ncsa"),
    ("odbl-1", "database", "open (?:data commons open )?database license", "odbl 1 0", "opendatacommons org licenses odbl"),
    ("odc-by-1", "commons", "open data commons attribution license", "odc by 1 0", "opendatacommons org licenses by"),
    ("ofl-1", "font", "(?:sil )?open font license", "ofl 1 1", "scripts sil org ofl"),
    ("osl-3", "open", "open software license(?: version| v)? v?3", "osl 3 0", "opensource org licenses? osl 3 0"),
    ("php-3", "php", "php license(?: version| v)? v?3", "php 3 0", "php net license 3"),
    ("postgresql", "postgresql", "postgresql license", "postgresql", "opensource org licenses? postgresql"),
    ("psf-2", "python", "python software foundation license", "psf 2 0", "docs python org license"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in)?to the public domain", "pddl 1 0", "opendatacommons org licenses pddl"),
    ("sspl-1", "server", "server side public license", "sspl 1 0", "mongodb com licensing server side public license"),
    ("unlicense", "unlicense", "the unlicense", "unlicense", "unlicense org"),
    ("upl-1", "universal", "universal permissive license", "upl 1 0", "opensource org licenses? upl"),
    ("vim", "vim", "vim license", "vim", "vimhelp org uganda"),
    ("w3c", "w3c", "w3c (?:software|document)[a-z ]* license", "w3c", "w3 org consortium legal"),
    ("wtfpl", "want", "do what the fuck you want to public license", "wtfpl", "wtfpl net"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "zlib", "zlib net zlib license"),
    ("zpl-2", "zope", "zope public license", "zpl 2 [01]", "zope org resources license"),
    ("all-rights-reserved", "reserved", "all rights reserved", "licenseref proprietary", "copyright gov title17"),
)

# Ways to state a licence, from the surest to the loosest: how sure, and the wording.
_FORMS = (
    (1.0, lambda name, spdx, url: f"spdx license identifier {spdx}(?: only| or later)?"),
    (0.95, lambda name, spdx, url: f"(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?{name}"),
    (0.9, lambda name, spdx, url: url),
    (0.8, lambda name, spdx, url: name),
)

# Parts of the signatures below: the words before a licence's name, and the conditions of a BSD text.
_UNDER = "(?:[a-z]+ under (?:an? |the )?(?:terms of (?:the )?)?)?"
_FSF = "as published by the free software foundation (?:either )?version"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_CONDITIONS = "(?:(?! this software is provided) [^ ]+){0,200}?"
_GRANT = "permission is hereby granted free of charge to any person"
_ENDORSE = "endorse or promote products derived from"


def _header(name: str, version: str) -> str:
    """The standard header of a GNU licence, with its later mentions of the licence."""
    return f"{_UNDER}{name} {_FSF} {version}(?:(?: [^ ]+){{0,90}} (?:copy of the|see the) {name})?"


# Sentences of licence texts and standard headers, which often stand without the licence's name:
# label, keyword, how sure, and the wording. The surer of two that cover the same words wins.
SIGNATURES = (
    ("bsd-4-clause", "redistribution", 0.99, f"{_BSD}{_CONDITIONS} all advertising materials mentioning features{_CONDITIONS} {_ENDORSE}"),
    ("bsd-3-clause", "redistribution", 0.98, f"{_BSD}{_CONDITIONS} {_ENDORSE}"),
    ("bsd-2-clause", "redistribution", 0.97, f"{_BSD} provided that the following conditions are met"),
    ("mit-0", "sublicense", 0.98, f"{_GRANT} obtaining a copy of this software(?: [^ ]+){{0,50}}? to whom the software is furnished to do so the software is provided"),
    ("mit", "hereby", 0.97, f"{_GRANT} obtaining a copy of this software and associated documentation files the software to deal in the software"),
    ("ncsa", "hereby", 0.97, f"{_GRANT} obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("bsl-1", "hereby", 0.97, f"{_GRANT} or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1", "font", 0.97, f"{_GRANT} obtaining a copy of the font software"),
    ("upl-1", "hereby", 0.97, "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "hereby", 0.97, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "hereby", 0.97, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("postgresql", "hereby", 0.97, "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "altered", 0.97, "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", 0.97, "this is free and unencumbered software released into the public domain"),
    ("cc0", "deed", 0.97, "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("wtfpl", "verbatim", 0.97, "copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("beerware", "stuff", 0.97, "as long as you retain this notice you can do whatever you want with this stuff"),
    ("apache-2", "contributor", 0.97, "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license"),
    ("psf-2", "psf", 0.97, "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("gpl-1", "gnu", 0.98, _header("gnu general public license", "1")),
    ("gpl-2", "gnu", 0.98, _header("gnu general public license", "2")),
    ("gpl-3", "gnu", 0.98, _header("gnu general public license", "3")),
    ("lgpl-2", "gnu", 0.98, _header("gnu (?:lesser|library) general public license", "2")),
    ("lgpl-3", "gnu", 0.98, _header("gnu lesser general public license", "3")),
    ("agpl-3", "affero", 0.98, _header("gnu affero general public license", "3")),
    ("gpl-2", "freedom", 0.97, "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3", "copyleft", 0.97, "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "copyleft", 0.97, "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "incorporates", 0.97, "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("cc-by-nc-sa", "attribution", 0.98, f"{_UNDER}creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "attribution", 0.98, f"{_UNDER}creative commons attribution non ?commercial no ?deriv(?:ative)?(?:s| works)?"),
    ("cc-by-nc", "attribution", 0.97, f"{_UNDER}creative commons attribution non ?commercial"),
    ("cc-by-nd", "attribution", 0.97, f"{_UNDER}creative commons attribution no ?deriv(?:ative)?(?:s| works)?"),
    ("cc-by-sa", "attribution", 0.97, f"{_UNDER}creative commons attribution share ?alike"),
)

_GIVEN = "(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?"
_VERSION = "(?: version| v)? v?"

# Short names, which need a version or a word about licensing beside them: label, keyword, wording.
SHORT_NAMES = (
    ("agpl-3", "agpl", f"(?:gnu )?agpl{_VERSION}3(?: 0)?"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3"),
    ("agpl", "agpl", f"(?:{_GIVEN}agpl|agpl licensed?)"),
    ("apache-2", "apache", f"{_GIVEN}apache{_VERSION}2(?: 0)?"),
    ("apache-2", "apache", "apache v?2(?: 0)? licensed?"),
    ("apache-2", "apache", "license apache v?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd", "bsd", f"(?:{_GIVEN}bsd|bsd licensed)"),
    ("cddl-1", "cddl", f"cddl{_VERSION}1(?: [01])?"),
    ("epl-1", "epl", f"(?:eclipse )?epl{_VERSION}1(?: 0)?"),
    ("epl-2", "epl", f"(?:eclipse )?epl{_VERSION}2(?: 0)?"),
    ("eupl", "eupl", f"eupl{_VERSION}1(?: [012])?"),
    ("fdl-1", "gfdl", "(?:gnu )?gfdl"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl{_VERSION}2(?: 0)?"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl{_VERSION}3(?: 0)?"),
    ("gpl", "gpl", f"(?:{_GIVEN}gpl|gpl licensed?)"),
    ("lgpl-2", "lgpl", f"(?:gnu )?lgpl{_VERSION}2(?: [01])?"),
    ("lgpl-2", "lgplv2", "(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl{_VERSION}3(?: 0)?"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3"),
    ("lgpl", "lgpl", f"(?:{_GIVEN}lgpl|lgpl licensed?)"),
    ("mit", "mit", f"(?:{_GIVEN}mit|mit licensed)"),
    ("mpl-1", "mpl", f"mpl{_VERSION}1(?: [01])?"),
    ("mpl-2", "mpl", f"mpl{_VERSION}2(?: 0)?"),
    ("ofl-1", "ofl", f"(?:sil )?ofl{_VERSION}1(?: [01])?"),
    ("psf-2", "psf", "psf license"),
)

# Lower-cases A to Z and turns everything between letters, digits and non-ASCII characters to blanks.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes  # with a blank on either side
    score: float
    pattern: re.Pattern[bytes]


def _rule(label: str, keyword: str, score: float, text: str) -> Rule:
    either = text.replace("license", "licen[cs]e")  # British spelling too
    return Rule(label, f" {keyword} ".encode(), score, re.compile(f" {either}(?= )".encode()))


def signature_rules(
    licences: tuple = LICENCES, signatures: tuple = SIGNATURES, short_names: tuple = SHORT_NAMES
) -> list[Rule]:
    """One rule for each signature and short name, and for each licence and way to state it."""
    rules = [_rule(*signature) for signature in signatures]
    rules += [_rule(label, keyword, 0.85, text) for label, keyword, text in short_names]
    for score, wording in _FORMS:
        for label, keyword, name, spdx, url in licences:
            text = wording(name, spdx, url)
            word = text.split()[0] if text.startswith("spdx") or text == url else keyword
            rules.append(_rule(label, word, score, text))
    return rules


def find_licences(text: str | None, rules: dict[bytes, list[Rule]]) -> tuple:
    """Word count, places of the fixed phrases, their labels, all labels and the surest score.

    Only rules whose keyword occurs run. Matches are taken from the surest rule down, longer ones
    first; one that lies inside a match taken before is dropped, so that a general name doesn't
    count within a more specific notice.
    """
    clean = b" " + (text or "").encode("utf-8", "replace").translate(_TO_WORDS) + b" "
    words = clean.split()
    awake = [rule for keyword, group in rules.items() if keyword in clean for rule in group]
    if not awake:
        return len(words), 0, None, None, "", "", 0.0
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        for m in re.finditer(f" {phrase}(?= )".encode(), line):
            places.append(line.count(b" ", 0, m.start()))
            base.add(label)
    found = [(-r.score, m.start() - m.end(), m.start(), m.end(), r.label) for r in awake for m in r.pattern.finditer(line)]
    taken: list[tuple[int, int]] = []
    labels, score = set(base), 1.0 if base else 0.0
    for minus_score, _, start, end, label in sorted(found):
        if not any(s <= start and end <= e for s, e in taken):
            taken.append((start, end))
            labels.add(label)
            score = max(score, -minus_score)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels of every text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases), ``first_word`` and
    ``last_word`` (where the first and last of them start, words from 0; null without any),
    ``base_labels``, ``labels`` and ``score`` (0 to 1, 0 without a label) for each row. Null and
    empty texts have no words and no labels. Repeated rows stay repeated. Other columns are ignored.
    """
    kinds = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules: dict[bytes, list[Rule]] = {}
        for rule in signature_rules():
            rules.setdefault(rule.keyword, []).append(rule)
        for b in batches:
            rows = [find_licences(t, rules) for t in b.column(1).to_pylist()]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0), *arrays], ["doc_id", *kinds])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(
        run,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
