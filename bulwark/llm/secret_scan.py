"""Secrets in texts: fixed patterns and a linear-chain conditional random field.

The random field tags white-space separated tokens as the begin of a secret,
the inside of one or neither.  It sees each token's shape and length, whether
it stands in a quotation of several tokens, the same of its neighbours, and how
technical the whole text is.  It learns from windows around the places that the
fixed patterns find in a bounded sample, also with passphrases and wrapped keys
put there, and then finds secrets that no fixed pattern describes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

OUTSIDE, BEGIN, INSIDE = range(3)
LENGTHS = np.array([6, 12, 20, 32])
NAMES_SECRET = re.compile(r"pass|pwd|secret|token|key|credential|auth", re.IGNORECASE)
QUOTED = re.compile(r"""(?<![^\s=:(\[{,])(["'`])(?=\S)(?:(?!\1)[^\n])++\1(?!\w)""")
SHAPES, SIGN, NAME, PLAIN, MIXED = 12, 1, 2, 3, 7
FIRST_QUOTED, NEXT_QUOTED, NAMED_QUOTED = 9, 10, 11
CLASSES = SHAPES * (len(LENGTHS) + 1) + 1  # the last stands for the text's ends
TECHNICAL = np.array([0.01, 0.05, 0.2])
MEMO_WORDS = 1_000_000


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns, leftmost first per kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def word_class(word: str) -> int:
    """Shape and length of a token as one number."""
    core = word.strip("\"'`,;()[]{}<>.!?#*%&$|")
    if core.isalpha():
        regular = core.islower() or core.istitle() or core.isupper()
        shape = 2 if len(core) < 24 and NAMES_SECRET.search(core) else PLAIN if regular else 8
    elif not core or core in ("=", ":", "=>", ":="):
        shape = 1 if core else 0
    elif core.isdigit():
        shape = 4
    elif "@" in core or "://" in core or re.fullmatch(r"[\d.:()+-]+", core):
        shape = 5
    elif re.fullmatch(r"[0-9a-fA-F]+", core):
        shape = 6
    elif any(map(str.isdigit, core)):
        shape = MIXED if re.fullmatch(r"[\w+/=.-]+", core, re.ASCII) else 8
    else:
        shape = 2 if len(core) < 24 and NAMES_SECRET.search(core) else 8
    if shape == PLAIN:
        return shape * (len(LENGTHS) + 1)
    return shape * (len(LENGTHS) + 1) + int(np.searchsorted(LENGTHS, len(core), "right"))


class WordClasses(dict):
    """Classes of the words met so far."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        self[word] = found = word_class(word)
        return found


def mark_quoted(text: str, classes: np.ndarray) -> np.ndarray:
    """The classes, with those of their own for the tokens of quotations of several tokens."""
    found = [m.span() for m in QUOTED.finditer(text) if len(m[0].split()) > 1]
    if not found:
        return classes
    starts, marked = np.array([m.start() for m in re.finditer(r"\S+", text)]), classes.copy()
    for start, end in found:
        first, last = np.searchsorted(starts, [start, end - 1], "right") - 1
        named = NAMES_SECRET.search(text, starts[first], start)
        marked[first:last + 1] = NEXT_QUOTED * (len(LENGTHS) + 1)
        marked[first] = (NAMED_QUOTED if named else FIRST_QUOTED) * (len(LENGTHS) + 1)
    return marked


def technical_level(classes: np.ndarray) -> int:
    """How many of a text's tokens are neither words nor punctuation, in four steps."""
    shapes = classes // (len(LENGTHS) + 1)
    return int(np.searchsorted(TECHNICAL, np.mean((shapes != PLAIN) & (shapes != 0)), "right")) if len(classes) else 0


@dataclass
class RandomField:
    """Weights of a tag given the token, two before, one after, the text's level, and of two tags in a row."""

    near: np.ndarray  # (4, CLASSES, 3)
    level: np.ndarray  # (4, 3)
    steps: np.ndarray  # (3, 3)

    OFFSETS = (0, -1, -2, 1)

    def __post_init__(self):
        self.lead = [_lead(weights) for weights in (*self.near, self.level)]

    def scores(self, padded: np.ndarray, level: int) -> np.ndarray:
        """Score of every tag at every token but the two at either end."""
        width = len(padded) - 4
        return self.level[level] + sum(weights[padded[2 + offset:2 + offset + width]]
                                       for weights, offset in zip(self.near, self.OFFSETS))

    def decode(self, classes: np.ndarray, level: int) -> np.ndarray:
        """The best sequence of tags (Viterbi).

        A stretch of other tags is in the best sequence only if its scores and
        steps outweigh those of "outside" all along.  Tokens that no such
        stretch can hold are outside; only the others need the recursion.
        """
        padded = np.pad(classes, 2, constant_values=CLASSES - 1)
        lead = self.lead[-1][level] + sum(of[padded[2 + offset:2 + offset + len(classes)]]
                                          for of, offset in zip(self.lead, self.OFFSETS))
        steps = self.steps - self.steps[OUTSIDE, OUTSIDE]
        within = steps[1:, 1:].max()
        ends = max(steps[OUTSIDE, 1:].max(), 0) + max(steps[1:, OUTSIDE].max(), 0)
        sums = np.append(0, np.cumsum(lead - within))
        least = np.minimum.accumulate(sums[:0:-1])[::-1] - np.maximum.accumulate(sums[:-1])
        unsure = np.flatnonzero(least <= ends - within + 1e-6)
        tags = np.zeros(len(classes), np.int8)
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if len(unsure) else []:
            before, after = run[0] > 0, run[-1] + 1 < len(classes)
            score = self.scores(padded[run[0]:run[-1] + 5], level)
            best = score[0] + (self.steps[OUTSIDE] if before else 0)
            back = []
            for own in score[1:]:
                ways = best[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + own
            tag = int((best + (self.steps[:, OUTSIDE] if after else 0)).argmax())
            for at, choice in zip(run[::-1], [*back[::-1], None]):
                tags[at] = tag
                tag = int(choice[tag]) if choice is not None else tag
        return tags


def _lead(weights: np.ndarray) -> np.ndarray:
    """By how much "outside" leads the better of the other tags at least."""
    return weights[:, OUTSIDE] - weights[:, 1:].max(axis=1)


def fit(windows: np.ndarray, levels: np.ndarray, tags: np.ndarray, rounds: int = 250, rate: float = 3.0) -> RandomField:
    """Maximum likelihood by gradient ascent on equally long windows of tokens.

    ``windows`` has two more classes at either end than ``tags``.
    """
    rows, times = np.unique(np.hstack([windows, levels[:, None], tags]), axis=0, return_counts=True)
    windows, levels, tags = np.split(rows, [windows.shape[1], windows.shape[1] + 1], axis=1)
    levels, n, width = levels[:, 0], times.sum(), tags.shape[1]
    near, level, steps = np.zeros((4, CLASSES, 3)), np.zeros((4, 3)), np.zeros((3, 3))
    squares = [np.full_like(w, 1e-8) for w in (near, level, steps)]
    seen = [windows[:, 2 + o:2 + o + width] for o in RandomField.OFFSETS]
    truth = np.eye(3)[tags]
    for _ in range(rounds):
        score = level[levels][:, None, :] + sum(w[c] for w, c in zip(near, seen))
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, width):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
        for t in range(width - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(steps + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        missing = (truth - np.exp(ahead + behind - whole)) * times[:, None, None]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - whole[..., None])
        paired = truth[:, :-1, :, None] * truth[:, 1:, None, :] - pairs
        slopes = [np.zeros_like(near), np.zeros_like(level), np.tensordot(times, paired.sum(axis=1), 1)]
        for slope, classes in zip(slopes[0], seen):
            np.add.at(slope, classes, missing)
        np.add.at(slopes[1], levels, missing.sum(axis=1))
        for weights, slope, square in zip((near, level, steps), slopes, squares):
            slope = slope / n - 1e-6 * weights
            square += slope ** 2
            weights += rate * slope / np.sqrt(square)
    return RandomField(near, level, steps)


WINDOW = 12


def _in_prose(classes: np.ndarray, tags: np.ndarray, length: int) -> np.ndarray:
    """The same place with a secret of mixed letters and digits, and a plain word for the sign before it."""
    steps = len(LENGTHS) + 1
    plain = np.where(classes // steps == 1, PLAIN * steps, classes)
    return np.where(tags > 0, MIXED * steps + length, plain)


def _replaced(near: np.ndarray, own: np.ndarray, at: int, before: tuple[int, ...], shapes: list[int], tagged: bool):
    """Classes and tags of a window with tokens of other ``shapes`` in place of the one at ``at``."""
    steps = len(LENGTHS) + 1
    classes = np.concatenate([near[:at + 2], np.array(shapes) * steps, near[at + 3:]])[:len(near)]
    classes[at + 2 - len(before):at + 2] = np.array(before, np.int64) * steps + [len(shapes) // 2 % 2 * (shape == NAME) for shape in before]
    tags = [BEGIN] + [INSIDE] * (len(shapes) - 1) if tagged else [OUTSIDE] * len(shapes)
    return classes, np.concatenate([own[:at], tags, own[at + 1:]])[:len(own)].astype(np.int64)


def _of_several_tokens(near: np.ndarray, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The same place with passphrases and wrapped keys; without a secret, with harmless quotations."""
    quoted = lambda first, n: [first] + [NEXT_QUOTED] * (n - 1)
    if not own.any():
        return [_replaced(near, own, WINDOW // 2, (PLAIN, NAME), [PLAIN] * 2, False)] + [
            _replaced(near, own, WINDOW // 2, before, quoted(FIRST_QUOTED, n), False)
            for before in ((), (PLAIN, SIGN)) for n in (2, 5)]
    at = int(np.flatnonzero(own)[0])
    found = [_replaced(near, own, at, before, quoted(first, n), True) for n in (2, 3, 5, 6)
             for before, first in (((NAME, SIGN), FIRST_QUOTED), ((PLAIN, NAME), FIRST_QUOTED), ((PLAIN, PLAIN), NAMED_QUOTED))]
    for before, n, length in product(((), (PLAIN, NAME)), (1, 2, 3, 5), (2, 4)):
        classes, tags = _replaced(near, own, at, before, [MIXED] * n, True)
        classes[at + 2:at + 2 + n] += length
        found.append((classes, tags))
    return found


def _windows(batches: Iterator[pa.RecordBatch], secrets_per_text: int) -> Iterator[pa.RecordBatch]:
    """Windows of token classes and tags around base spans, and one from each text's middle."""
    memo = WordClasses()
    for batch in batches:
        out = []
        for value in batch["text"]:
            text = value.as_py() or ""
            words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
            if len(words) < WINDOW:
                continue
            classes = np.array([memo[text[s:e]] for s, e in words])
            marked = mark_quoted(text, classes)
            inside_quotation = marked == NEXT_QUOTED * (len(LENGTHS) + 1)
            starts, tags = np.array([s for s, _ in words]), np.zeros(len(words), np.int64)
            for start, kind, end in base_spans(text):
                value_start = ASSIGN.match(text, start).start(2) if kind == 0 else start
                first, last = np.searchsorted(starts, [value_start, end - 1], "right") - 1
                while not inside_quotation[first] and last + 1 < len(words) and inside_quotation[last + 1]:
                    last += 1  # a quoted passphrase is one secret, though the pattern ends with its first word
                tags[first:last + 1] = INSIDE
                tags[first] = BEGIN
            level = technical_level(classes)
            padded = np.pad(marked, 2, constant_values=CLASSES - 1)
            for at in {len(words) // 2, *np.flatnonzero(tags == BEGIN)[:secrets_per_text].tolist()}:
                at = min(max(0, at - WINDOW // 2), len(words) - WINDOW)
                near, own = padded[at:at + WINDOW + 4], tags[at:at + WINDOW]
                out.append((near, own, level))
                out += [(*window, level) for window in _of_several_tokens(near, own)]
                if own.any():
                    out += [(_in_prose(near, np.pad(own, 2), length), own, level) for length in (2, 3, 4)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([x.tolist() for x in c]) if i < 2 else pa.array(c, pa.int64())
                                              for i, c in enumerate(zip(*out))], ["classes", "tags", "level"])


def learn(docs: DataFrame, id_col: str, text_col: str, sample_rows: int, secrets_per_text: int) -> RandomField:
    """Fit the random field on ``sample_rows`` texts and ``secrets_per_text`` places in each at most."""
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = given.where("id is not null").select("id").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    rows = given.join(F.broadcast(chosen), "id", "left_semi").mapInArrow(
        lambda batches: _windows(batches, secrets_per_text), "classes array<long>, tags array<long>, level long").toPandas().sort_values("level")
    if rows.empty:
        return RandomField(np.zeros((4, CLASSES, 3)), np.tile([9.0, 0, 0], (4, 1)), np.zeros((3, 3)))
    return fit(np.stack(rows["classes"]), rows["level"].to_numpy(), np.stack(rows["tags"]))


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = 2000, secrets_per_text: int = 8) -> DataFrame:
    """Find the secrets of every text.

    Returns one row per input row: ``id_col`` and ``spans``, an array of
    (kind, start, end) in code points, end exclusive, by start and kind.  The
    kinds are the fixed patterns ``assign``, ``access`` and ``hex``, and
    ``model`` for what the random field finds outside their matches.  Null and
    empty texts have no spans; other columns are ignored.  The random field
    is fitted on at most ``sample_rows`` texts, and on the first
    ``secrets_per_text`` secrets of each, so that one long list of keys does
    not outweigh the rest; it searches all texts whole.
    """
    field = learn(docs, id_col, text_col, sample_rows, secrets_per_text)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda batches: _scan(batches, field), f"id {kind}, spans array<struct<kind:string,start:long,end:long>>"
    ).withColumnRenamed("id", id_col)


def _scan(batches: Iterator[pa.RecordBatch], field: RandomField) -> Iterator[pa.RecordBatch]:
    memo = WordClasses()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = []
        for value in batch["text"]:
            text = value.as_py() or ""
            spans = base_spans(text)
            found.append([{"kind": KINDS[k], "start": s, "end": e}
                          for s, k, e in sorted(spans + _tagged(text, spans, field, memo))])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, kind)], ["id", "spans"])


def _tagged(text: str, known: list[tuple[int, int, int]], field: RandomField, memo: WordClasses) -> list[tuple[int, int, int]]:
    """Spans of the random field, cut at the tokens that known spans touch."""
    words = text.split()
    classes = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
    tags = field.decode(mark_quoted(text, classes), technical_level(classes))
    if not tags.any():
        return []
    spans: list[tuple[int, int, int]] = []
    open_ = False
    for tag, word in zip(tags, re.finditer(r"\S+", text)):
        if tag == OUTSIDE or any(word.start() < e and s < word.end() for s, _, e in known):
            open_ = False
        elif tag == INSIDE and open_:
            spans[-1] = (spans[-1][0], 3, word.end())
        else:
            spans.append((word.start(), 3, word.end()))
            open_ = True
    return spans


def span_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and joined texts of the spans, for comparing runs without revealing secrets."""
    def of(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(id_col, of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("spans", lambda x: x["kind"] != "model")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
