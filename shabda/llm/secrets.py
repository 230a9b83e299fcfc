"""Secrets in texts: fixed patterns, and formats learnt from what the patterns find.

The patterns label credentials of three kinds. From a bounded sample of them, and of other
tokens, the scan infers one probabilistic automaton for each kind, one for ordinary codes
(long tokens with a digit) and one for ordinary words (all others). Every token that no
pattern covers, if as long as the shortest credential that the patterns accept, is then
scored by how much likelier its spelling is under a credential format than under the
ordinary one.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.automaton import Automaton
from shabda.llm.common import id_texts, stored

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_KEYWORDS = ("passw", "secret", "token", "api")
LEAST = 6            # characters of the shortest credential that the patterns accept
_TOKEN = re.compile("[A-Za-z0-9+/_=-]{%d,}" % LEAST)
_DIGIT = re.compile("[0-9]")

SAMPLE = {"assign": 600, "access": 600, "hex": 600, "code": 600, "word": 12000}  # distinct examples, at most
HELD_OUT = 5         # every fifth of them only sets the threshold
MISSED = 0.02        # share of held-out credentials that the threshold may miss


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the fixed patterns, by start, then by kind as listed."""
    found = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex", m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _other_tokens(text: str, spans: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Tokens that no span touches. Spans must be sorted by start; both lists are walked once."""
    found, taken, i = [], 0, 0
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while i < len(spans) and spans[i][0] < end:
            taken, i = max(taken, spans[i][1]), i + 1
        if taken <= start:
            found.append((start, end, "code" if end - start >= 16 and _DIGIT.search(m[0]) else "word", m[0]))
    return found


def _half(token: str) -> int:
    return crc32(token.lower().encode()) & 1


class Formats:
    """Automata of the credential kinds and of ordinary codes and words, with score thresholds."""

    def __init__(self, examples: dict[str, list[str]]):
        words = [f for w in examples.get("word", []) for f in (w, w.lower(), w.upper())]  # ordinary in capitals too
        self.ordinary = {other: [Automaton([v for v in values if _half(v) == half] or [default]) for half in (0, 1)]
                         for other, values, default in (("code", examples.get("code", []), "0" * 16),
                                                        ("word", words, "a" * LEAST))}
        kinds = [k for k in KINDS if len(examples.get(k, [])) >= HELD_OUT]
        self.kinds = {k: Automaton([v for i, v in enumerate(examples[k]) if i % HELD_OUT]) for k in kinds}
        self.threshold = {}
        for other in self.ordinary:
            scores = sorted(self.score(v, other) for k in kinds for v in examples[k][::HELD_OUT])
            self.threshold[other] = max(0.0, scores[int(MISSED * len(scores))]) if scores else float("inf")

    def score(self, token: str, other: str) -> float:
        """Log-likelihood ratio per character of the best credential format to ordinary codes or words.

        The examples of these may hold secrets, so a token is judged by the half it is not in.
        """
        best = max((a.log_likelihood(token) for a in self.kinds.values()), default=float("-inf"))
        return (best - self.ordinary[other][1 - _half(token)].log_likelihood(token)) / (len(token) + 1)

    def finder(self) -> Callable[[str], tuple[list, list]]:
        """A function that gives a text's pattern matches, and its other secrets as kind ``format``."""
        @lru_cache(1 << 17)
        def secret(token: str, other: str) -> bool:
            return self.score(token, other) >= self.threshold[other]

        def find(text: str) -> tuple[list[tuple[int, int, str, str]], list[tuple[int, int, str, str]]]:
            base = pattern_spans(text)
            others = _other_tokens(text, base) if self.kinds else []
            return base, [(start, end, "format", value) for start, end, other, value in others if secret(value, other)]

        return find


def _by_hash(value: str) -> tuple[int, str]:
    return crc32(value.encode()), value


def learn_formats(docs: DataFrame, id_col: str, text_col: str) -> Formats:
    """Formats from the distinct tokens of each kind with the least hashes in the whole table."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[str]] = {kind: set() for kind in SAMPLE}
        for batch in batches:
            for _, text in id_texts(batch):
                base = pattern_spans(text)
                for _, _, kind, value in base + _other_tokens(text, base):
                    kept[kind].add(value)
            kept = {k: set(heapq.nsmallest(SAMPLE[k], values, key=_by_hash)) for k, values in kept.items()}
        rows = [(kind, value) for kind, values in kept.items() for value in values]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                         names=["kind", "value"])

    found = stored(docs.select(id_col, text_col).mapInArrow(sample, "kind string, value string"), "secret-examples")
    examples = {}
    for kind, most in SAMPLE.items():
        values = found.filter(F.col("kind") == kind).select("value").distinct()
        rows = values.orderBy(F.crc32("value"), "value").limit(most).collect()
        examples[kind] = [r.value for r in rows]
    return Formats(examples)


def redact_secrets(docs: DataFrame, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret value in its texts replaced by ``mask``; all rows and columns stay.

    The words that introduce a credential stay too. A missing text stays missing.
    """
    formats = learn_formats(docs, id_col, text_col)

    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = formats.finder()
        for batch in texts:
            yield batch.map(lambda text: clean(text, *find(text)), na_action="ignore")

    def clean(text: str, base: list, new: list) -> str:
        parts, at = [], 0
        for start, end in sorted((end - len(value), end) for _, end, _, value in base + new):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    return docs.withColumn(text_col, F.pandas_udf(redact, "string")(text_col))


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every row of ``docs``.

    Columns: id; ``n_assign``, ``n_access``, ``n_hex`` count the pattern matches;
    ``base_sha256`` digests their ``kind:start:end`` list; ``spans`` lists all spans that way,
    those found by format as kind ``format``. Offsets count code points, ends excluded. A
    missing text counts as empty and has no spans; repeated rows are scanned each; other
    columns are ignored; an empty table gives an empty result. Without labelled credentials
    in the corpus no format is learnt and only the patterns count.
    """
    formats = learn_formats(docs, id_col, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = formats.finder()
        for batch in batches:
            rows = []
            for key, text in id_texts(batch):
                base, new = find(text)
                every = sorted(base + new, key=lambda s: (s[0], (*KINDS, "format").index(s[2])))
                listed = [",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in some) for some in (base, every)]
                rows.append((key, *(sum(s[2] == k for s in base) for k in KINDS),
                             hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds)],
                names=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(id_col, text_col).mapInArrow(
        judge, f"`{id_col}` long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
