"""Which tokens of two tokenizers cover the same bytes of a text, and how common each pairing is.

One tokenizer is byte-level (a tokenizers file), the other writes pieces with byte fallback
(a sentencepiece model). Texts are cut at single spaces that no token of either can cross;
the parts repeat heavily, so every worker aligns each distinct part once and looks the others
up. Where two tokens end at the same byte, a group ends: groups are the smallest stretches
that both tokenizers cut out of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_texts, stored, unused_name

BATCH_BYTES = 1_000_000
CACHED_PARTS = 600_000
# So many parts are tokenized as one string, and so many strings at a time.
CHUNK_PARTS = 200
CHUNKS = 50
# Pairings that make up a 200,000th of all or more are looked up in a broadcast table, which can
# then hold no more rows than that. All others are joined by a shuffle.
BROADCAST_PAIRS = 200_000

# A space between two words. Runs of spaces, and the mark with which sentencepiece writes a
# space, may form tokens of their own and are not cut.
_CUT = re.compile(r" (?<=[^ ▁] )(?=[^\s▁])")
_NOT_EVERY_SPACE = re.compile(r" (?=[\s▁]|$)|▁ ")
_CANNOT_JOIN = re.compile(r"\s| $|.*▁", re.DOTALL)


def _parts(text: str) -> list[str]:
    if text[:1] == " " or _NOT_EVERY_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ") if text else []


def _byte_alphabet() -> dict[int, int]:
    """Character of a byte-level vocabulary -> the byte it stands for.

    Printable Latin-1 characters stand for their own byte; the other bytes are written, in
    order, as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: b for b in shown} | {256 + i: b for i, b in enumerate(hidden)}


class PartAligner:
    """Numbers the parts it is given and holds their tokens, groups and pairs of tokens.

    Columns of ``sizes``: tokens of A, tokens of B, groups, pairs. The pairs of part i start at
    ``starts[i]`` of ``pairs`` and are numbered a * |B| + b. Parts that the tokens do not spell are ``odd``.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes(alphabet.get(ord(c), 0) for c in self.a.id_to_token(i) or "") for i in range(self.size_a)]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.length_a = np.array(list(map(len, self.bytes_a)))
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # Tokens as they are written behind a comma, a bar and a semicolon: those of A, then those of B.
        self.written = [f"{sep}{i}" for size in (self.size_a, self.size_b) for sep in ",|;" for i in range(size)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int32)
        self.starts = np.zeros(0, np.int64)
        self.odd = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)

    def learn(self, parts: set[str]) -> None:
        """Align the parts not seen before. Each is read with a space before it."""
        joined, single = [], []
        for part in [p for p in parts if p not in self.number]:
            (single if _CANNOT_JOIN.match(part) else joined).append(part)
        waiting = [joined[i:i + CHUNK_PARTS] for i in range(0, len(joined), CHUNK_PARTS)] + [[p] for p in single]
        results = []
        while waiting:
            chunks, waiting = waiting[:CHUNKS], waiting[CHUNKS:]
            texts = [" ".join(chunk) for chunk in chunks]
            found_a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
            found_b = self.b.encode(texts, return_type="offset_mapping", num_threads=1)
            for chunk, text, a, b in zip(chunks, texts, found_a, found_b):
                ids_a, ids_b, whole = a.ids, b["ids"], b" " + text.encode()
                spelt = b"".join(map(self.bytes_b.__getitem__, ids_b)) == whole and (
                    self.a.normalizer is None or b"".join(map(self.bytes_a.__getitem__, ids_a)) == whole)
                if not spelt and len(chunk) > 1:
                    waiting += [[part] for part in chunk]
                    continue
                self.number.update(zip(chunk, range(len(self.number), len(self.number) + len(chunk))))
                results.append(self._align(chunk, ids_a, a.offsets, ids_b, b["offsets"]) if spelt else
                               (np.zeros((1, 4), np.int32), np.zeros(0, np.int64), True))
                if not spelt:
                    self.groups.append("")
        if results:
            sizes, pairs, odd = zip(*results)
            self.odd = np.concatenate([self.odd, np.repeat(odd, list(map(len, sizes)))])
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.starts = np.cumsum(self.sizes[:, 3], dtype=np.int64) - self.sizes[:, 3]

    def _align(self, chunk: list[str], ids_a: list[int], spans_a: list[tuple[int, int]],
               ids_b: list[int], spans_b: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, bool]:
        """Character spans deal the tokens out to the parts. Inside a part, where a token may end
        within a character, the lengths of the decoded bytes tell its place."""
        part_ends = np.cumsum(np.fromiter(map(len, chunk), np.int64, len(chunk)) + 1)
        a, b = np.array(ids_a), np.array(ids_b)
        to_a = np.searchsorted(_span_ends(spans_a), part_ends, "right")
        to_b = np.searchsorted(_span_ends(spans_b) + 1, part_ends, "right")
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])

        # Tokens overlap just before every place where one of them ends; a group ends where both do.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        group_ends = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)]
        part_bytes = ends_a[to_a - 1]
        to_group = np.searchsorted(group_ends, part_bytes, "right")
        self._write_groups(a, np.searchsorted(group_ends, ends_a), b, np.searchsorted(group_ends, ends_b), to_a + to_b)
        up_to = np.stack([to_a, to_b, to_group, np.searchsorted(ends, part_bytes, "right")], axis=1)
        return np.diff(up_to, axis=0, prepend=0).astype(np.int32), a[at_a] * self.size_b + b[at_b], False

    def _write_groups(self, a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, parts: np.ndarray) -> None:
        """Write the tokens group by group, those of A first; ``parts`` are the ends of the parts among them."""
        def separator(group: np.ndarray, first: int) -> np.ndarray:
            return np.where(np.diff(group, prepend=-1) > 0, first, 0)

        code = np.concatenate([separator(group_a, 2) * self.size_a + a,
                               3 * self.size_a + separator(group_b, 1) * self.size_b + b])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        written = list(map(self.written.__getitem__, code[order].tolist()))
        start = 0
        for end in parts.tolist():
            self.groups.append("".join(written[start:end]))
            start = end


def _span_ends(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans))[1::2]


def _aligned_rows(keys: list[int | None], texts: list[list[str]], aligner: PartAligner, names: list[str]) -> pa.RecordBatch:
    """Add up the parts of every text."""
    numbers = [[aligner.number[p] for p in parts] for parts in texts]
    part = np.fromiter(chain.from_iterable(numbers), np.int64, sum(map(len, numbers)))
    row = np.repeat(np.arange(len(keys)), list(map(len, numbers)))
    odd = np.unique(row[aligner.odd[part]])
    if len(odd):
        for i in odd:
            numbers[i] = []
        spelt = ~np.isin(row, odd)
        part, row = part[spelt], row[spelt]
    sums = [np.bincount(row, aligner.sizes[part, i], len(keys)).astype(np.int64) for i in range(4)]
    groups = ["".join([aligner.groups[i] for i in found])[1:] for found in numbers]

    n_pairs = aligner.sizes[part, 3].astype(np.int64)
    places = np.repeat(aligner.starts[part] - (np.cumsum(n_pairs) - n_pairs), n_pairs) + np.arange(n_pairs.sum())
    span = aligner.size_a * aligner.size_b
    found, times = np.unique(np.repeat(row, n_pairs) * span + aligner.pairs[places], return_counts=True)
    offsets = pa.array(np.searchsorted(found, np.arange(len(keys) + 1) * span), pa.int32())
    pairs = found % span
    pairs = (pairs // aligner.size_b) << 32 | pairs % aligner.size_b
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), *map(pa.array, sums), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))], names=names)


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, pairs, times) for every row of ``docs``.

    ``byte_level_path`` names a tokenizers file (A), ``pieces_path`` a sentencepiece model (B),
    both on the machine that submits the job; their bytes travel with the tasks. A reads the
    text with a space before it, as B adds one. ``groups`` lists the token ids of each group,
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each distinct pair of overlapping tokens as
    a << 32 | b, ``times`` how often it occurs, and ``n_links`` sums that up.

    Missing and empty texts, and texts that the tokens do not spell byte by byte, have no
    tokens: zeros, no groups, no pairs. Repeated rows are each aligned; other columns are
    ignored; an empty table gives an empty result.
    """
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores already
        aligner = PartAligner(byte_level, pieces)

        def flush(keys: list[int | None], texts: list[list[str]]) -> pa.RecordBatch:
            if len(aligner.number) > CACHED_PARTS:
                aligner.clear()
            aligner.learn(set(chain.from_iterable(texts)))
            return _aligned_rows(keys, texts, aligner, names)

        for batch in batches:
            keys, texts, size = [], [], 0
            for key, text in id_texts(batch):
                keys.append(key)
                texts.append(_parts(text))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield flush(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield flush(keys, texts)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        align, f"`{id_col}` long, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "pairs array<long>, times array<long>")


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by how well the whole table supports each row's links.

    The support of a pair is the number of rows that hold it. ``count_sum`` adds it up over a
    row's links; ``n_best`` counts the links whose pair is the best supported one of its A
    token, ties included. Rows without links have zeros. All other columns stay.
    """
    row = unused_name(aligned, "row")
    rows = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-tokens")
    support = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    support = stored(support, "pair-counts")
    token = F.shiftright("pair", 32)
    best = support.groupBy(token.alias("a")).agg(F.max("n").alias("most"))
    rated = support.join(best, token == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("is_best"))
    total = support.agg(F.sum("n")).first()[0] or 0
    frequent = rated.filter(F.col("n") >= total / BROADCAST_PAIRS)

    links = rows.select(row, F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    often = links.join(F.broadcast(frequent), "pair")
    seldom = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(rated, "pair")
    sums = often.unionByName(seldom).groupBy(row).agg(
        F.sum(F.col("is_best") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return (rows.drop("pairs", "times").join(sums, row, "left").drop(row)
            .fillna(0, ["n_best", "count_sum"]))
