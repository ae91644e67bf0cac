"""Near-duplicate vectors and texts against brute force, odd rows included."""

from __future__ import annotations

import random

import numpy as np

from bulwark.llm import text_dedup
from bulwark.llm.components import connected_components
from bulwark.llm.shingles import shingle_set
from bulwark.llm.text_dedup import keep_one_of_each, link_texts
from bulwark.llm.vector_dedup import link_vectors


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated passes over all pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + rng.standard_normal(16) * rng.choice([0, 0.1, 0.3, 0.6])).tolist()) for i in range(300)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = [(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, []), rows[0]]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id int, bucket string")
    got = {r["vec_id"]: r for r in link_vectors(spark, df, miss=1e-7).collect()}
    least = groups(unit, linked)
    assert len(got) == 305
    for i in unit:
        assert got[i]["n_links"] == sum(a == i for a, _ in linked)
        assert (got[i]["component_id"], got[i]["kept"]) == (least[i], least[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))
    assert link_vectors(spark, df.limit(0)).count() == 0


def edited_texts(count: int) -> list[tuple[int, str]]:
    """Made-up texts: a few originals and copies of them with some words changed."""
    rng = random.Random(3)
    originals = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 40, 200]))] for _ in range(15)]
    made = []
    for i in range(count):
        words = list(originals[i % 15])
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
        made.append((i, " ".join(words)))
    return made


def test_texts_match_brute_force(spark):
    rows = edited_texts(240)
    sets = {i: set(shingle_set(text, 3).tolist()) for i, text in rows}
    linked = [(a, b) for a in sets for b in sets
              if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    odd = [(900, None), (901, ""), (902, " \n "), (903, "one two"), (904, "ONE\ttwo"), (905, "long " * 200_000), (None, "one two"), rows[0]]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows + odd], "doc_id long, text string, id int, label string")
    got = {r["doc_id"]: r for r in link_texts(spark, df, shingle_words=3, percent=85).collect()}
    least = groups(sets, linked)
    assert {i: got[i]["component_id"] for i in sets} == least
    assert all(got[i]["n_shingles"] == len(sets[i]) for i in sets)
    assert [got[i]["component_id"] for i in (900, 901, 902, 903, 904, 905)] == [900, 901, 902, 903, 903, 905]
    assert (got[900]["n_shingles"], got[903]["n_shingles"], got[905]["n_shingles"]) == (0, 1, 1)
    assert link_texts(spark, df.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(2, text, "a"), (1, text + " end", "b"), (3, "other words here", "c"), (3, "other words here", "c"),
                                (None, text, "d")], "doc_id long, text string, n string")
    kept = keep_one_of_each(spark, df)
    assert kept.columns == df.columns
    assert sorted((r["doc_id"] or 0, r["n"]) for r in kept.collect()) == [(0, "d"), (1, "b"), (3, "c")]


def test_links_grow_with_the_texts_and_not_with_their_pairs(spark, monkeypatch):
    """Copies of one made-up text with two words changed in each: all are alike or nearly."""
    written = []

    def counted(session, links):
        written.append(links.count())
        return connected_components(session, links)

    monkeypatch.setattr(text_dedup, "connected_components", counted)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    for size in (250, 500):
        rows = []
        for i in range(size):
            words = list(base)
            for place in rng.sample(range(60), 2):
                words[place] = f"x{rng.randrange(10_000)}"
            rows.append((i, " ".join(words)))
        sets = {i: set(shingle_set(text, 3).tolist()) for i, text in rows}
        linked = [(a, b) for a in sets for b in sets
                  if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
        got = link_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
        assert {r["doc_id"]: r["component_id"] for r in got.collect()} == groups(sets, linked)
        assert written.pop() < 10 * size


def test_different_texts_with_one_id_all_stay(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(5, text("a")), (5, text("b")), (5, text("b")), (5, text("c")), (1, text("d")), (7, text("b") + " end"), (8, text("e"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r["text"].split()[0] for r in keep_one_of_each(spark, df).collect()]
    assert sorted(kept) == ["a0", "b0", "c0", "d0", "e0"]
    assert keep_one_of_each(spark, df.limit(0)).count() == 0
