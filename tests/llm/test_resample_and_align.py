"""Importance draws and token alignment against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickerlake.llm import jobs, resample, token_alignment

SCHEMA = "doc_id long, text string, rank int, pair string, row int, score string"


def _texts() -> dict[int, str | None]:
    """Made-up texts with copies, odd white space, special-token strings, and one very long word and run of blanks."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeßé€", k=rng.randint(1, 7))) for _ in range(60)]
    texts: dict[int, str | None] = {n: " ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for n in range(60)}
    texts |= {60: None, 61: "", 62: " ", 63: "One", 64: texts[5], 65: texts[5], 66: "a\n b\n\n  c \t d  ", 67: "x<|endoftext|> <s>"}
    texts |= {68: "a▁b c", 69: "x" * 50_000, 70: " " * 50_000 + "é\xa0 \x1c !", 71: " ".join(rng.choices(vocabulary, k=20_000))}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, 1, "clash", 2, "x") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)  # one row is repeated


def _features(text: str | None) -> tuple[int, list[int]]:
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def test_draw_towards_a_target(spark, docs, texts):
    target = ["aé b", texts[7], None]
    rows = [*texts.items(), (3, texts[3])]
    found = {k: _features(t) for k, t in rows}
    s = Counter(f for k, _ in rows for f in found[k][1])
    t = Counter(f for x in target for f in _features(x)[1])
    gain = lambda f: math.floor(
        1000 * math.log((t[f] + 1) * (s.total() + 10_000) / ((s[f] + 1) * (t.total() + 10_000)))
    )
    weights = {k: sum(map(gain, fs)) for k, (_, fs) in found.items()}
    h = {k: int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16) for k in texts}
    scores = {k: weights[k] + math.floor(-1000 * math.log(-math.log((h[k] + 0.5) / 4294967296))) for k in texts}
    fit = sorted((k for k, _ in rows if found[k][0] >= 20), key=lambda k: (-scores[k], k))
    result = resample.resample_to_target(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    result = result.collect()
    assert len(result) == len(rows)
    assert all((r.n_features, r.weight, r.score) == (len(found[r.doc_id][1]), weights[r.doc_id], scores[r.doc_id]) for r in result)
    drawn = sorted((r for r in result if r["rank"]), key=lambda r: r["rank"])
    assert [(r["rank"], r.doc_id) for r in drawn] == list(enumerate(fit[: len(fit) * 30 // 100], 1))


def test_exact_place_among_ties(spark):
    rng = random.Random(1)
    for values in ([5], [7] * 50, [rng.randint(-3, 3) for _ in range(90)], [rng.randint(-(2**62), 2**62) for _ in range(300)]):
        rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
        for n in {1, len(values) // 2 + 1, len(values)}:
            assert resample.nth_largest(rows, rows.v, n) == sorted(values, reverse=True)[n - 1]


def test_ties_go_to_smaller_ids(spark):
    rows = spark.createDataFrame([(n, 30, 0, 0, 5 if n % 4 else 9) for n in range(40)], "doc_id long, n_words int, n_features int, weight int, score long")
    drawn = resample.draw_highest(rows.repartition(4), percent=40).where("rank is not null").orderBy("rank").collect()
    assert [r.doc_id for r in drawn] == [0, 4, 8, 12, 16, 20, 24, 28, 32, 36, 1, 2, 3, 5, 6, 7]


def _groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    """Cut both token lists where they end together."""
    groups, x, y, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if x <= y and i < len(a):
            groups[-1][0].append(a[i][0])
            x, i = x + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            y, j = y + len(b[j][1]), j + 1
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def test_token_alignment(docs, texts):
    byte_level, pieces = token_alignment.tokenizer_files()
    a_model, b_model = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment._byte_level_tokens(a_model), token_alignment._piece_tokens(b_model)
    aligned = {}
    for k, text in texts.items():
        whole = f" {text}".encode()
        a = [(n, a_bytes[n]) for n in a_model.encode(f" {text}", add_special_tokens=False).ids]
        b = [(n, b_bytes[n]) for n in b_model.encode(text or "")]
        restored = text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole
        aligned[k] = (len(a), len(b), _groups(a, b)) if restored else (0, 0, [])
    assert aligned[68] == (0, 0, []) and aligned[67][0]  # a piece-model blank isn't restored; special strings are text
    links = {k: [(a[-1], b[-1]) for a, b in g] for k, (_, _, g) in aligned.items()}
    counts = Counter(p for k in [*texts, 3] for p in links[k])
    most = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    rows = token_alignment.rate_links(token_alignment.align_tokens(docs, byte_level, pieces)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        n_a, n_b, groups = aligned[r.doc_id]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        own = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(own)), r.doc_id
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def test_rare_pairs_are_counted_too(docs, monkeypatch):
    """With hardly any pair copied to the tasks, all others go through the shuffled join."""
    aligned = token_alignment.align_tokens(docs, *token_alignment.tokenizer_files())
    copied = sorted(token_alignment.rate_links(aligned).drop("pairs", "times").collect())
    monkeypatch.setattr(token_alignment, "HOT_PAIRS", 20)
    assert sorted(token_alignment.rate_links(aligned).drop("pairs", "times").collect()) == copied


def _aligner() -> token_alignment._Aligner:
    with open(token_alignment.tokenizer_files()[0], "rb") as f, open(token_alignment.tokenizer_files()[1], "rb") as g:
        files = f.read(), g.read()
    pieces = token_alignment._piece_tokens(sentencepiece.SentencePieceProcessor(model_proto=files[1]))
    return token_alignment._Aligner(*files, (token_alignment._byte_level_tokens(Tokenizer.from_buffer(files[0])), pieces))


def test_words_remembered_are_bounded_by_their_size():
    """Texts without blanks are single words, so a few of them can fill a task's memory."""
    aligner, rng = _aligner(), random.Random(4)
    for _ in range(20):
        list(aligner.describe(["".join(rng.choices("abcdeßé€", k=200_000))]))  # made-up text
    assert sum(map(len, aligner.texts)) < 12_000_000


def test_forgotten_words_are_aligned_alike(texts, monkeypatch):
    parts = [[t] for _ in range(3) for t in texts.values()]
    plenty = _aligner()
    whole = [[c.to_pylist() for c in plenty.describe(part)] for part in parts]
    monkeypatch.setattr(token_alignment, "_TOKENS_KEPT", 300)
    short = _aligner()
    assert [[c.to_pylist() for c in short.describe(part)] for part in parts] == whole
    assert len(short.texts) < len(plenty.texts)


def test_empty_inputs(spark, docs):
    empty = docs.limit(0)
    assert resample.resample_to_target(empty, empty).collect() == []
    assert all(r["rank"] is None for r in resample.resample_to_target(docs, empty, percent=0).collect())
    aligned = token_alignment.align_tokens(empty, *token_alignment.tokenizer_files())
    assert token_alignment.rate_links(aligned).collect() == []
