"""Runs of repeated words against brute force, odd rows included."""

from __future__ import annotations

import random

import pytest

from bulwark.llm.periodic_runs import find_runs, run_digest


def runs(words, min_words, min_repeats):
    """All runs, by comparing the words at every distance; the first distance that fits a run is its period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i - start + period >= max(min_words, min_repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(count):
    rng = random.Random(7)
    for _ in range(count):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.7:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            for i in range(start + period, min(len(words), start + 45)):
                words[i] = words[i - period]
        yield words


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (3, 3)])
def test_runs_match_brute_force(spark, min_words, min_repeats):
    texts = list(made_up_texts(400))
    df = spark.createDataFrame([(i, " \t".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    for row in find_runs(df, min_words=min_words, min_repeats=min_repeats).collect():
        words = texts[row["doc_id"]]
        want = runs(words, min_words, min_repeats)
        assert [tuple(r) for r in row["runs"]] == want
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in want)]
        assert (row["n_words"], row["collapsed"]) == (len(words), " ".join(kept))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "no no no no no no"), (4, "no no no no no no"), (None, "no no"),
            (5, "long " * 100_000), (6, "é è é è é è é è É")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_words int, runs string")
    got = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(df).collect()))
    assert got == [(0, 2, [], "no no"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 6, [(0, 6, 1)], "no"),
                   (4, 6, [(0, 6, 1)], "no"), (5, 100_000, [(0, 100_000, 1)], "long"), (6, 9, [(0, 8, 2)], "é è É")]
    digest = {r["doc_id"]: r for r in run_digest(find_runs(df)).collect()}
    assert (digest[6]["start"], digest[6]["length"], digest[6]["period"], digest[6]["exponent_milli"]) == (0, 8, 2, 4000)
    assert digest[1]["n_runs"] == 0 and digest[1]["length"] is None and digest[1]["runs_sha256"] == digest[1]["collapsed_sha256"]
    assert find_runs(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(df, min_repeats=2)
