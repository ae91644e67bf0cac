"""Removed passages against brute force over all windows, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bulwark.llm.repeated_passages import remove_repeats


def brute_force(texts, window):
    """Words of every text that no repeated window covers, and how many there were."""
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1 for k in range(window)}
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def made_up_texts():
    """Copies, near copies, one passage in most texts, passages just too short, and words that repeat."""
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    common, short = fresh(40), fresh(34)
    long = fresh(400)
    texts = []
    for i in range(160):
        words = fresh(rng.choice([5, 60, 120]))
        if i % 3:
            words += common
        if i % 7 == 0:
            words += short
        if i % 5 == 0:
            near = list(long)
            for _ in range(rng.randrange(4)):
                near[rng.randrange(400)] = f"x{i}"
            words += near[rng.randrange(50):]
        texts.append(" \n".join(words + fresh(rng.choice([0, 3]))))
    return texts + texts[:3] + [None, "", " \t ", "a " * 36, "b " * 35, "c d " * 40, "É é " * 18 + "\x0b x", "long " * 50_000]


@pytest.mark.parametrize("stretches", [4096, 8])
def test_removed_words_match_brute_force(spark, stretches):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, seed string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(spark, df, seed_stretches=stretches).collect()}
    want = brute_force(texts, 35)
    assert [i for i in got if got[i] != want[i]] == [] and len(got) == len(texts)
    assert any(0 < gone < n for n, gone, _ in want)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(1, text), (1, text), (None, "alone")], "doc_id long, text string")
    assert sorted((r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(spark, df).collect()) == [
        (1, 0, "alone"), (50, 50, ""), (50, 50, "")]
    assert remove_repeats(spark, df.limit(0)).count() == 0
