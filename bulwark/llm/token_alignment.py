"""How the tokens of two tokenizers line up in the same texts.

Tokens of both sides are laid over the bytes of a text.  Where tokens of both
sides end together, a group ends; a token of one side is linked with every
token of the other side that shares a byte with it.  Links over a whole
corpus tell which tokens of two vocabularies stand for the same text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulwark.sources.stores import materialize

UNEVEN_SPACE = re.compile(r" (?:\Z|(?=\s)|(?<=\s ))")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
ENCODED_ALONE = re.compile(r"\A\s| \Z|▁")
ENCODED_WORDS = 2_000
MEMO_WORDS = 300_000
MEMO_LINKS = 3_000_000
SLICE_BYTES = 1 << 20
ID_BITS = 31  # a pair of token ids is one long: the first id, then ID_BITS bits of the second


class Encoder:
    """The tokens of a space and a text, and the bytes that each token stands for.

    ``.json`` files are read by ``tokenizers`` and must be byte-level,
    ``.model`` files by ``sentencepiece``.  Special strings in a text are
    plain text.
    """

    def __init__(self, path: str):
        if path.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            library = Tokenizer.from_file(path)
            library.no_truncation()
            library.no_padding()
            library.encode_special_tokens = True
            self.encode: Callable[[str], list[int]] = (
                lambda text: library.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            entries = {i: _plain_bytes(entry) for entry, i in library.get_vocab().items()}
            self.bytes = [entries.get(i, b"") for i in range(max(entries) + 1)]
        else:
            from sentencepiece import SentencePieceProcessor

            library = SentencePieceProcessor(model_file=path)
            self.encode = lambda text: library.encode(text[1:], add_bos=False, add_eos=False)
            self.bytes = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                          else library.id_to_piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())]
        self.size = np.array([len(b) for b in self.bytes])
        self.by_word = not any(re.search(r"\S ", b.decode("utf-8", "replace")) for b in self.bytes)

    def ids(self, text: str) -> list[int] | None:
        """The tokens of ``text``, which starts with a space, or none if they do not give it back byte by byte."""
        found = self.encode(text)
        return found if b"".join(map(self.bytes.__getitem__, found)) == text.encode() else None


def _plain_bytes(entry: str) -> bytes:
    """Decode an entry of a byte-level vocabulary, which writes every byte as one visible character."""
    return bytes(_byte_of().get(c, 0) for c in entry) if all(c in _byte_of() for c in entry) else entry.encode()


@lru_cache
def _byte_of() -> dict[str, int]:
    """Visible Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def align_tokens(docs: DataFrame, first_path: str, second_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group and link the tokens that two tokenizers give for a space and each text.

    Returns one row per input row: ``id_col``, the numbers ``n_a`` and ``n_b``
    of tokens, ``n_groups`` and ``n_links``, ``groups`` (the ids of each group
    as ``a1,a2|b1``, joined by semicolons), and the distinct linked pairs of
    ids as ``pairs`` (see ``pair_of``) with how often each is linked as
    ``times``.  Null and empty texts have no tokens, nor do texts that one of
    the tokenizers does not give back byte by byte.  Other columns are ignored; ids
    may be null or repeated.  Both files must exist on every machine.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(
        lambda batches: _aligned(batches, aligner(first_path, second_path)),
        f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    ).withColumnRenamed("id", id_col)


def pair_of(first_id: int, second_id: int) -> int:
    return first_id << ID_BITS | second_id


class Aligner:
    """Groups and links of the tokens of two encoders, kept by word.

    Neither kind of tokenizer joins text over a single space, so tokens of
    both sides end together before each, and a text is aligned as its words
    are.  Every word has a number, by which the arrays and ``groups`` hold what
    is known of it.  When there are too many words, those met most are kept.
    """

    def __init__(self, first: Encoder, second: Encoder):
        self.first, self.second = first, second
        self.by_word = first.by_word and second.by_word
        self.id_bits = [len(e.bytes).bit_length() for e in (first, second)]
        self._start([], [], np.empty((0, 4), np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

    def _start(self, words: list[str], groups: list[str], sizes: np.ndarray, links: np.ndarray, met: np.ndarray) -> None:
        self.number = {w: i for i, w in enumerate(words)}
        self.groups = groups
        self.sizes = sizes  # tokens of both sides, groups and links; no tokens if the word is not given back
        self.links = links  # of all words in order, as the first id, then the bits of the second
        self.met = met

    def words(self, text: str) -> list[str]:
        """The parts of a text between single spaces."""
        if not text or not self.by_word:
            return [text] if text else []
        return SINGLE_SPACE.split(text) if UNEVEN_SPACE.search(f" {text}") else text.split(" ")

    def numbers(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.number]
        if new:
            self._learn(new)
        found = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        self.met += np.bincount(found, minlength=len(self.met))
        return found

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if not self.by_word or ENCODED_ALONE.search(w)]
        apart = set(alone)
        joined = [w for w in words if w not in apart]
        parts = [joined[i:i + ENCODED_WORDS] for i in range(0, len(joined), ENCODED_WORDS)] + [[w] for w in alone]
        known: list[str] = []
        lost: list[str] = []
        ids: tuple[list[int], list[int]] = ([], [])
        while parts:
            part = parts.pop()
            text = " " + " ".join(part)
            found = [e.ids(text) for e in (self.first, self.second)]
            if None not in found:
                known += part
                for side, more in zip(ids, found):
                    side += more
            elif len(part) > 1:
                parts += [part[:len(part) // 2], part[len(part) // 2:]]
            else:
                lost += part
        groups, sizes, links = self._align(known, *(np.array(side, np.int64) for side in ids))
        self.number.update((w, i) for i, w in enumerate(known + lost, len(self.number)))
        self.groups += groups + [""] * len(lost)
        self.sizes = np.concatenate([self.sizes, sizes, np.zeros((len(lost), 4), np.int64)])
        self.links = np.concatenate([self.links, links])
        self.met = np.concatenate([self.met, np.zeros(len(known) + len(lost), np.int64)])

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups, sizes and links of words whose tokens are ``a`` and ``b``."""
        word_at = np.cumsum([0] + [len(w.encode()) + 1 for w in words])
        a_at, b_at = (np.cumsum(e.size[ids]) - e.size[ids] for e, ids in ((self.first, a), (self.second, b)))
        starts = np.sort(np.concatenate([a_at, b_at]))
        both = np.diff(starts, prepend=-1) == 0
        group_at, link_at = starts[both], starts[~both]  # two tokens share bytes from the later of their starts on
        links = (a[np.searchsorted(a_at, link_at, "right") - 1] << self.id_bits[1]
                 | b[np.searchsorted(b_at, link_at, "right") - 1])
        sizes = np.stack([np.diff(np.searchsorted(at, word_at)) for at in (a_at, b_at, group_at, link_at)], 1)

        side = np.concatenate([2 * np.searchsorted(group_at, a_at, "right"), 2 * np.searchsorted(group_at, b_at, "right") + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        marks = np.where(np.diff(side, append=-1) == 0, ",", np.where(side % 2, ";", "|")).tolist()
        written = [f"{i}{mark}" for i, mark in zip(np.concatenate([a, b])[order].tolist(), marks)]
        edges = np.cumsum([0, *(sizes[:, 0] + sizes[:, 1])]).tolist()
        return ["".join(written[s:e])[:-1] for s, e in zip(edges, edges[1:])], sizes, links

    def links_of(self, numbers: np.ndarray) -> np.ndarray:
        """The links of words, one word after the other."""
        count = self.sizes[:, 3]
        start, count = (np.cumsum(count) - count)[numbers], count[numbers]
        return self.links[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]

    def forget(self) -> None:
        """Keep the memory of the words bounded."""
        if len(self.number) > MEMO_WORDS or len(self.links) > MEMO_LINKS:
            often = self.met > np.median(self.met)
            links = self.links_of(np.flatnonzero(often))
            if len(links) > MEMO_LINKS // 2:
                often[:], links = False, links[:0]
            self._start(list(compress(self.number, often)), list(compress(self.groups, often)),
                        self.sizes[often], links, self.met[often])


@lru_cache(maxsize=2)
def aligner(first_path: str, second_path: str) -> Aligner:
    return Aligner(encoder(first_path), encoder(second_path))


def _aligned(batches: Iterator[pa.RecordBatch], known: Aligner) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = held = 0
        for at, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if at > start and held + size > SLICE_BYTES:
                yield _align(batch.slice(start, at - start), known)
                start, held = at, 0
            held += size
        if batch.num_rows:
            yield _align(batch.slice(start), known)


def _align(batch: pa.RecordBatch, known: Aligner) -> pa.RecordBatch:
    docs = batch.num_rows
    texts = [known.words(text) for text in batch["text"].to_pylist()]
    words = known.numbers(list(chain.from_iterable(texts)))
    doc = np.repeat(np.arange(docs), [len(t) for t in texts])
    whole = np.ones(docs, bool)
    whole[doc[known.sizes[words, 0] == 0]] = False
    words, doc = words[whole[doc]], doc[whole[doc]]

    edges = np.searchsorted(doc, np.arange(docs + 1))
    sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(known.sizes[words], 0)])[edges], axis=0)
    written = list(map(known.groups.__getitem__, words.tolist()))
    groups = [";".join(written[s:e]) for s, e in zip(edges.tolist(), edges[1:].tolist())]

    first_bits, second_bits = known.id_bits
    links = np.sort(np.repeat(np.arange(docs), sums[:, 3]) << first_bits + second_bits | known.links_of(words))
    at = np.flatnonzero(np.diff(links, prepend=-1))
    times, links = np.diff(at, append=len(links)), links[at]
    starts = np.searchsorted(links, np.arange(docs + 1) << first_bits + second_bits).astype(np.int32)
    pairs = (links >> second_bits & (1 << first_bits) - 1) << ID_BITS | links & (1 << second_bits) - 1
    known.forget()
    return pa.RecordBatch.from_arrays([
        batch["id"], *(pa.array(column) for column in sums.T), pa.array(groups, pa.string()),
        pa.ListArray.from_arrays(pa.array(starts), pa.array(pairs)),
        pa.ListArray.from_arrays(pa.array(starts), pa.array(times.astype(np.int32)))],
        ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def rate_links(spark: SparkSession, aligned: DataFrame, broadcast_pairs: int = 500_000) -> DataFrame:
    """Rate the links of each text by how many texts of the corpus hold the same pair of ids linked.

    ``aligned`` is what ``align_tokens`` returns, with any columns but
    ``pairs``, ``times`` and ``n_links`` left out or added.  Its ``pairs`` and
    ``times`` give way to ``n_best`` (links whose pair is in the most texts among all
    pairs of its first id, ties included) and ``count_sum`` (that number of
    texts, summed over the links).

    The pairs found in the most texts, ``broadcast_pairs`` at most, are sent
    to all tasks, which settles most links where they are.  Only links of
    rarer pairs are shuffled.
    """
    stored = materialize(spark, aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    found = materialize(spark, stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "linked-pairs")
    first_id = F.shiftright("pair", ID_BITS)
    most = found.groupBy(first_id.alias("first")).agg(F.max("n").alias("most"))
    counts = materialize(spark, found.join(most, first_id == F.col("first")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")

    least = _least_broadcast(counts, broadcast_pairs)
    links = stored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    widespread = F.broadcast(counts.where(F.col("n") >= least))
    rated = links.join(widespread, "pair")
    if least > 1:
        rare = links.join(widespread.select("pair"), "pair", "left_anti")
        rated = rated.unionByName(rare.join(counts.where(F.col("n") < least), "pair"))
    sums = rated.groupBy("_row").agg(F.sum(F.col("n") * F.col("times")).alias("count_sum"),
                                     F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    return stored.select("_row", *kept).join(sums, "_row", "left").select(
        *kept, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"))


def _least_broadcast(counts: DataFrame, limit: int) -> int:
    """The smallest power of two such that at most ``limit`` pairs are in that many texts."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("pairs")).orderBy(F.desc("power")).collect()
    least, total = 2 ** 62, 0
    for power, pairs in sizes:
        total += pairs
        if total > limit:
            return least
        least = 2 ** power
    return 1
