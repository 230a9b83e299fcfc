"""Language-model scores of texts by prediction by partial matching over bytes.

The model spells a text byte by byte, white space included. Each byte is predicted from the longest
known context of up to five bytes before it, across words; a byte that the context has
not seen costs an escape, after which shorter contexts predict it with the bytes of the longer
ones excluded. Every context counts, however rare, so the model grows with the corpus; its contexts
are spread over the tasks by their last bytes.

Word frequencies are a second, simpler model. Words that make up more than a fixed share of the corpus,
which bounds their number, are looked up in the tasks; only the rare rest is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes, stored

ORDER = 5                  # at most 7: a context and the byte after it share a 64-bit number
COMMON_WORDS = 100_000     # a word is common from this part of all tokens on, so no more can be
SHARED_ORDER = 2           # contexts of up to so many bytes are known to every task
BLOCK_BYTES = 8_000_000    # bytes of texts spelled at once
PART_BYTES = 4_000_000     # bytes of all texts for each part of the contexts
PIECE_BYTES = 2_000_000    # bytes of texts taken apart at once where no block is needed
WORDS_AT_ONCE = 400_000
EDGE = b"\xff"             # stands before and after every text; UTF-8 never holds it


def held_out_column(id_col: str) -> F.Column:
    """Rows kept from training: a seventh of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether each is really there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _ends(strings: np.ndarray, k: int) -> np.ndarray:
    """The last byte of every string with the k bytes before it."""
    return strings & np.uint64((1 << 8 * (k + 1)) - 1)


class Order:
    """What followed the contexts of one length: counts by sorted keys of context and byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.contexts, self.starts = np.unique(keys >> np.uint64(8), return_index=True)
        self.total = self.sums(counts)
        self.kinds = np.diff(np.append(self.starts, len(keys)))
        self.shorter = np.zeros(len(self.contexts))  # how often the same bytes followed the next shorter context

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(values) else np.zeros(0)


class Contexts:
    """Byte contexts that end alike, with all that followed them, and escape estimates.

    ``strings`` are distinct numbers, each of the bytes of a context and the one after it, and ``counts``
    how often they occur. Contexts of fewer bytes than ``shared.order`` + 1 are those of ``shared``.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray, order: int, shared: Contexts | None = None):
        self.order = order
        self.orders: dict[int, Order] = dict(shared.orders) if shared else {}
        least = shared.order + 1 if shared else 0
        keys, n = strings[counts > 0], counts[counts > 0].astype(np.float64)
        for k in range(order, least - 1, -1):
            keys, inverse = np.unique(_ends(keys, k), return_inverse=True)
            n = np.bincount(inverse, n, len(keys))
            if k < order:
                self.orders[k + 1].shorter = self.orders[k + 1].sums(n[inverse])
            self.orders[k] = Order(keys, n)
        if shared and len(keys):
            at, _ = _find(self.orders[least - 1].keys, _ends(keys, least - 1))
            self.orders[least].shorter = self.orders[least].sums(self.orders[least - 1].counts[at])

    def costs(self, strings: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of every string after the bytes before it."""
        cost = np.zeros(len(strings))
        rows = np.arange(len(cost))
        n_excluded, excluded = np.zeros(len(cost)), np.zeros(len(cost))
        for k in range(self.order, -1, -1):
            order, keys = self.orders[k], _ends(strings[rows], k)
            at, known = _find(order.contexts, keys >> np.uint64(8))
            if not known.any():
                continue
            place, seen = _find(order.keys, keys)
            new = np.where(known, order.kinds[at] - excluded, 0)
            whole = np.where(known, order.total[at] - n_excluded, 0) + new
            share = np.where(seen, order.counts[place], new)
            some = new > 0
            cost[rows[some]] += np.log10(share[some] / whole[some])
            left = ~seen
            n_excluded = np.where(known, order.shorter[at], 0)[left]
            excluded = np.where(known, order.kinds[at], 0)[left]
            rows = rows[left]
        cost[rows] -= np.log10(256 - excluded)
        return cost


def pieces(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``PIECE_BYTES`` of text.

    A batch is limited by its rows alone, and a text taken apart needs many times its own room.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def _packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on.

    Sorted or small numbers are alike in most bytes, so a shuffle compresses them to less than half.
    """
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: list[bytes], kind: type) -> np.ndarray:
    """The numbers of all packed runs, in order."""
    runs = [np.frombuffer(p, np.uint8).reshape(np.dtype(kind).itemsize, -1) for p in packed]
    return np.concatenate(runs, axis=1).T.copy().view(kind).ravel()


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, c): how often each word of any text occurs in the texts not held out.

    Every text ends with one empty word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train: Counter = Counter()
        other: set = set()

        def flush() -> pa.RecordBatch:
            rows = list(train.items()) + [(w, 0) for w in other - train.keys()]
            train.clear()
            other.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                               pa.array([r[1] for r in rows], pa.int64())], names=["word", "c"])

        for batch in batches:
            for held_out, text in id_bytes(batch):
                words = text.lower().split()
                words.append(b"")
                (other if held_out else train).update(words)
                if len(train) + len(other) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    return (docs.select("held_out", text_col).mapInArrow(count, "word binary, c long")
            .groupBy("word").agg(F.sum("c").alias("c")))


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, packed with the bytes before it, and where texts start."""
    whole = np.frombuffer(EDGE * ORDER + b"".join(t + EDGE * ORDER for t in texts), np.uint8)
    strings = np.zeros(len(whole) - ORDER, np.uint64)
    for column in range(ORDER + 1):
        strings <<= np.uint64(8)
        strings |= whole[column:column + len(strings)]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    # Of the edge bytes between two texts, the first ends a text and the rest only lead into the next.
    ends = np.cumsum(sizes + ORDER - 1)
    coded = np.ones(len(strings), bool)
    coded[(ends[:, None] - np.arange(1, ORDER)).ravel()] = False
    return strings[coded], np.cumsum(sizes) - sizes


def _by_part(strings: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts strings by part, and their parts: contexts with the same last bytes share one."""
    ends = _ends(strings, SHARED_ORDER + 1) >> np.uint64(8)
    part = (ends * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_parts)
    order = np.argsort(part, kind="stable")
    return order, part[order]


def text_costs(texts: DataFrame) -> DataFrame:
    """(row, cost): the log10 probability of every text under the byte contexts of those not held out.

    ``texts`` has a number for each ``row``, ``text`` and ``held_out``, and gives the same rows whenever it is
    read. Blocks of texts send their distinct strings to the parts that count them, and get costs back.
    """
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks, n_parts = size // BLOCK_BYTES + 1, size // PART_BYTES + 1
    blocks = texts.select("row", F.col("text").cast("binary").alias("text"), "held_out",
                          F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block"))

    def lowered(block: pa.Table | pa.RecordBatch) -> list[bytes]:
        return [(t or b"").lower() for t in block["text"].cast(pa.binary()).to_pylist()]

    def send(block: pa.Table) -> pa.Table:
        strings, starts = _strings(lowered(block))
        held_out = np.repeat(block["held_out"].to_numpy(), np.diff(np.append(starts, len(strings))))
        train, times = np.unique(strings[~held_out], return_counts=True)
        strings = np.union1d(train, strings[held_out])
        n = np.zeros(len(strings), np.int64)
        n[np.searchsorted(strings, train)] = times
        order, part = _by_part(strings, n_parts)
        parts, starts = np.unique(part, return_index=True)
        rows = np.split(order, starts[1:])
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(parts), pa.int64()),
                         "part": parts.astype(np.int64),
                         "strings": pa.array([_packed(strings[r]) for r in rows], pa.binary()),
                         "n": pa.array([_packed(n[r]) for r in rows], pa.binary())})

    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            strings, _ = _strings(lowered(batch))
            keys, n = np.unique(_ends(strings, SHARED_ORDER), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], names=["string", "n"])

    # At most one row for each three bytes, however large the corpus is.
    short = (texts.filter("NOT held_out").select("text").mapInArrow(count_short, "string long, n long")
             .groupBy("string").agg(F.sum("n").alias("n")).toArrow())
    shared = Contexts(short["string"].to_numpy().astype(np.uint64), short["n"].to_numpy(), SHARED_ORDER)

    def estimate(part: pa.Table) -> pa.Table:
        strings, inverse = np.unique(_unpacked(part["strings"].to_pylist(), np.uint64), return_inverse=True)
        n = np.bincount(inverse, _unpacked(part["n"].to_pylist(), np.int64), len(strings))
        costs = Contexts(strings, n, ORDER, shared).costs(strings)[inverse]
        ends = np.cumsum([len(x) // 8 for x in part["strings"].to_pylist()])
        return pa.table({"block": part["block"], "part": part["part"],
                         "costs": pa.array([_packed(x) for x in np.split(costs, ends[:-1])], pa.binary())})

    def add_up(block: pa.Table, priced: pa.Table) -> pa.Table:
        strings, starts = _strings(lowered(block))
        coded = pa.array(strings).dictionary_encode()
        found = coded.dictionary.to_numpy()
        by_size = np.argsort(found)
        costs = np.empty(len(found))
        costs[by_size[_by_part(found[by_size], n_parts)[0]]] = _unpacked(priced.sort_by("part")["costs"].to_pylist(), np.float64)
        return pa.table({"row": block["row"], "cost": np.add.reduceat(costs[coded.indices.to_numpy()], starts)})

    costs = (blocks.groupBy("block").applyInArrow(send, "block long, part long, strings binary, n binary")
             .groupBy("part").applyInArrow(estimate, "block long, part long, costs binary"))
    return blocks.groupBy("block").cogroup(costs.groupBy("block")).applyInArrow(add_up, "row long, cost double")


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Code lengths of every row of ``docs`` under a model of the rows not held out.

    Columns: id; ``held_out``; ``n_tokens`` words and one end; ``n_known`` of them seen in
    training; ``train_tokens`` in all training texts; ``base_score``, the log10 probability
    under add-one word frequencies; ``score``, that under the byte model. A-Z count as lower
    case. A missing text counts as empty and consists of its end; repeated rows are scored
    each and trained on each; other columns are ignored; an empty table gives an empty result.
    """
    docs = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out_column(id_col).alias("held_out"))
                  .withColumn("row", F.monotonically_increasing_id()), "texts")
    costs = stored(text_costs(docs), "text-costs")
    counts = stored(word_counts(docs, "text"), "word-counts")
    totals = counts.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    n, v = totals.n or 0, totals.v or 0
    common = counts.filter(F.col("c") >= max(1, n // COMMON_WORDS)).toArrow()
    places = {w: i for i, w in enumerate(common["word"].to_pylist())}
    # The last row stands for words to be joined: it adds nothing here.
    c = np.append(common["c"].to_numpy(), 0)
    table = np.stack([np.log10(c + 1), c > 0], axis=1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = len(table) - 1
        for batch in pieces(batches):
            rows, rest = [], []
            for text in batch.column(1).cast(pa.binary()):
                tokens = (text.as_py() or b"").lower().split()
                tokens.append(b"")
                at = np.fromiter((places.get(t, rare) for t in tokens), np.int64, len(tokens))
                rows.append((len(tokens), *table[at].sum(axis=0)))
                rest.append([tokens[i] for i in np.flatnonzero(at == rare)])
            sums = np.array(rows, np.float64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1]), pa.array(sums[2].astype(np.int64)), pa.array(rest, pa.list_(pa.binary()))],
                names=["id", "held_out", "row", "n_tokens", "log_count", "known", "rare"])

    parts = stored(docs.select("id", "text", "held_out", "row").mapInArrow(
        look_up, "id long, held_out boolean, row long, n_tokens long, log_count double, known long, "
                 "rare array<binary>"), "text-words")
    rare = (parts.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("c") + 1)).alias("more_count"), F.count_if(F.col("c") > 0).alias("more_known")))

    def more(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0))

    return parts.drop("rare").join(costs, "row").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + more("more_known")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log_count") + more("more_count") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        F.col("cost").alias("score"))
