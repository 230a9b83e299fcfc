"""SimHash near-duplicate detection with a binary-trie self-join.

Every text gets a 64-bit fingerprint. Fingerprints that differ in at most three bits must
agree on three of six bit blocks, so each distinct fingerprint goes to the twenty groups
named by its block triples; a group shares at least 31 bits. Inside a group the fingerprints
form a binary trie. The join walks pairs of its nodes from the top, adds one error where the
two branches differ, and drops a pair once its errors exceed the budget. Groups report only
links that join separate parts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes, stored, unused_name
from shabda.llm.components import connected_components

BLOCKS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
SHINGLES_AT_ONCE = 255 * 400
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Each word
    shingle counts as often as it occurs; a text shorter than one shingle is one shingle,
    and a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - width, 0)
    starts, ends = starts[:last + 1].tolist(), ends[min(width, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        shingles = [joined[s:e] for s, e in zip(starts[at:at + SHINGLES_AT_ONCE],
                                                ends[at:at + SHINGLES_AT_ONCE])]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 rows fit one byte, which numpy adds fastest.
        counts += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0,
                                  dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fp) with the fingerprint as a signed long."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, fingerprint(text, width)) for key, text in id_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array(np.array([r[1] for r in rows], np.uint64).view(np.int64))],
                names=[id_col, "fp"])

    return docs.select(id_col, text_col).mapInArrow(sign, f"`{id_col}` long, fp long")


def trie_pairs(values: np.ndarray, group: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Index pairs of ``values`` in the same group that differ in at most ``budget`` bits.

    ``values`` (unsigned, distinct within a group) are sorted by group, then value. A trie
    node is a range of rows with a common prefix, so a step to the next bit only finds where
    each range splits. Pairs come in arrays of two columns; at most a fixed number of node
    pairs is open at once per level.
    """
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    lo, hi = edges[:-1], edges[1:]
    keep = hi - lo > 1
    roots = np.stack([lo[keep], hi[keep], lo[keep], hi[keep], np.zeros(keep.sum(), np.int64)])
    stack = [(63, roots)]
    while stack:
        bit, pairs = stack.pop()
        while bit >= 0 and pairs.shape[1]:
            if pairs.shape[1] > PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                stack.append((bit, pairs[:, half:]))
                pairs = pairs[:, :half]
                continue
            a_lo, a_hi, b_lo, b_hi, errors = pairs
            a_mid, b_mid = (_split(values, start, end, bit) for start, end in ((a_lo, a_hi), (b_lo, b_hi)))
            same = a_lo == b_lo
            parts = [np.stack([a_lo, a_mid, b_lo, b_mid, errors]),
                     np.stack([a_mid, a_hi, b_mid, b_hi, errors]),
                     np.stack([a_lo, a_mid, b_mid, b_hi, errors + 1]),
                     np.stack([a_mid, a_hi, b_lo, b_mid, errors + 1])[:, ~same]]
            pairs = np.concatenate(parts, axis=1)
            a_lo, a_hi, b_lo, b_hi, errors = pairs
            alive = (a_hi > a_lo) & (b_hi > b_lo) & (errors <= budget)
            alive &= (a_lo != b_lo) | (a_hi - a_lo > 1)
            pairs, bit = pairs[:, alive], bit - 1
        if pairs.shape[1]:
            yield pairs[[0, 2]].T


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where each range of rows with a common prefix turns from 0 to 1 in ``bit``."""
    lo, hi, mask = lo.copy(), hi.copy(), np.uint64(1 << bit)
    open_ = np.flatnonzero(lo < hi)
    while len(open_):
        mid = (lo[open_] + hi[open_]) // 2
        one = (values[mid] & mask) != 0
        hi[open_[one]], lo[open_[~one]] = mid[one], mid[~one] + 1
        open_ = open_[lo[open_] < hi[open_]]
    return lo


def _join_parts(labels: np.ndarray, pairs: np.ndarray) -> None:
    """Give both ends of every pair, and all they are tied to, the least label."""
    while len(pairs):
        a, b = labels[pairs[:, 0]], labels[pairs[:, 1]]
        apart = a != b
        pairs, a, b = pairs[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row (fp, node) for each distinct fingerprint. A group reports at
    most one link for each of its rows.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("fingerprints are grouped for at most three differing bits")
    masks = [sum((1 << end) - (1 << start) for start, end in blocks)
             for blocks in combinations(BLOCKS, 3)]
    keys = F.array(*[F.struct(F.lit(i).alias("part"),
                              F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
                     for i, m in enumerate(masks)])
    groups = (prints.select("fp", "node", F.explode(keys).alias("k")).select("k.*", "fp", "node")
              .repartition("part", "key").sortWithinPartitions("part", "key", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rows = np.stack([table.column(i).to_numpy().astype(np.int64) for i in range(4)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
            cut = last[-1] + 1 if len(last) else 0  # the last group may go on in the next batch
            rest = rows[:, cut:]
            yield from links_of(rows[:, :cut])
        if rest is not None:
            yield from links_of(rest)

    def links_of(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        new = np.concatenate(([True], (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])))
        group, values = np.cumsum(new), rows[2].view(np.uint64)
        order = np.lexsort((values, group))  # Spark sorts signed
        group, values, nodes = group[order], values[order], rows[3][order]
        labels = np.arange(len(values))
        for pairs in trie_pairs(values, group, max_bits):
            _join_parts(labels, pairs)
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[labels[tied]])],
                                         names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long")


def simhash_near_dedup(docs: DataFrame, width: int = 3, max_bits: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    The fingerprint is 16 lower-case hexadecimal digits. Rows whose fingerprints differ in
    at most ``max_bits`` bits are linked, and ``component_id`` is the smallest id reachable
    over links, the row itself included. A missing text counts as empty; texts without words
    have fingerprint zero and are linked like any other; a repeated id stays repeated; a missing
    id names no group; other columns are ignored; an empty table gives an empty result.
    """
    signed = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    prints = stored(signed.groupBy("fp").agg(F.min(id_col).alias("node")), "fingerprint-nodes")
    parts = connected_components(near_links(prints.filter("node is not null"), max_bits))
    classes = stored(prints.join(parts, "node", "left")
                     .select("fp", F.coalesce("component", "node").alias("component_id")),
                     "fingerprint-classes")
    return signed.join(classes, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, width: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id.

    Rows are told apart by themselves, not by their ids: those that repeat an id stay unless their
    texts are near copies, and those without an id stay if no row of their group has one. An empty
    table stays empty; all columns stay, whatever their names.
    """
    row = unused_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = simhash_near_dedup(numbered, width, max_bits, row, text_col)
    first = F.struct(F.col(id_col).isNull().alias("lacks_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    chosen = (groups.select(row, "component_id").join(numbered.select(F.col(id_col), row), row)
              .groupBy("component_id").agg(F.min(first).alias("first")).select(F.col("first.row").alias(row)))
    return numbered.join(chosen, row, "left_semi").select(*docs.columns)
