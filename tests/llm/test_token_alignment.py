"""Aligned tokens of two tokenizers against a byte-by-byte reading."""

from __future__ import annotations

import os
import random
from collections import Counter

from bulwark.llm import token_alignment
from bulwark.llm.token_alignment import Aligner, Encoder, align_tokens, encoder, pair_of, rate_links

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def covers(path, text):
    """Tokens of a text as (id, first byte, end), from the library's own answer for the whole text."""
    encode, at, out = encoder(path), 0, []
    for i in encode.encode(" " + text):
        out.append((i, at, at + len(encode.bytes[i])))
        at = out[-1][2]
    return out if b"".join(encode.bytes[i] for i, _, _ in out) == f" {text}".encode() else None


def plain_reading(text):
    a, b = covers(FIRST, text or ""), covers(SECOND, text or "")
    if not text or a is None or b is None:
        return [], [], "", []
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups, start = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    return a, b, ";".join(groups), links


def made_up_texts():
    rng = random.Random(11)
    words = ["unbelievable", "Straße", "naïve", "x1y2", "日本語", "don't", "...", "😀", "a\nb", "internationalisation", "the", "of"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "s", "!"]) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    return texts + [None, "", " ", "  two  spaces ", "\tx", "a▁b", "<|endoftext|> </s> <s>", "ends ", "\n\n", "a " * 3000, texts[0]]


def test_alignment_matches_a_plain_reading(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, pairs string")
    want = [plain_reading(t) if len(t or "") < 5000 else None for t in texts]
    aligned = align_tokens(df, FIRST, SECOND)
    for row in aligned.collect():
        if want[row["doc_id"]] is None:
            assert row["n_a"] >= 3000
            continue
        a, b, groups, links = want[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (len(a), len(b), groups, len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert dict(zip(row["pairs"], row["times"])) == Counter(pair_of(*link) for link in links)


def test_links_are_rated_alike_with_any_broadcast(spark):
    texts = [t for t in made_up_texts() if len(t or "") < 5000]
    df = spark.createDataFrame([(i % 50, t) for i, t in enumerate(texts)], "doc_id long, text string")
    links = [plain_reading(t)[3] for t in texts]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    want = sorted((i % 50, sum(counts[p] for p in found), sum(counts[p] == best[p[0]] for p in found)) for i, found in enumerate(links))
    for pairs in (500_000, 20, 0):
        rated = rate_links(spark, align_tokens(df, FIRST, SECOND).drop("groups"), broadcast_pairs=pairs)
        assert sorted((r["doc_id"], r["count_sum"], r["n_best"]) for r in rated.collect()) == want
    assert rate_links(spark, align_tokens(df.limit(0), FIRST, SECOND)).count() == 0


def test_common_words_are_encoded_once_whatever_the_spaces(monkeypatch):
    monkeypatch.setattr(token_alignment, "MEMO_WORDS", 20)
    known, encoded = Aligner(Encoder(FIRST), Encoder(SECOND)), []
    for side in (known.first, known.second):
        monkeypatch.setattr(side, "encode", lambda text, encode=side.encode: encoded.append(text) or encode(text))
    for i in range(50):
        words = known.words(f"the  internationalisation of the word{i} the internationalisation")
        groups = [known.groups[n] for n in known.numbers(words)]
        assert ";".join(groups) == plain_reading(" ".join(words))[2]
        known.forget()
        assert len(known.number) <= 20
    assert sum("internationalisation" in text for text in encoded) <= 4  # on each side alone and after two spaces
