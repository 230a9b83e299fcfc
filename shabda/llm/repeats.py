"""Removal of long byte strings that earlier documents hold as well.

Every 50-byte string of a text is a suffix cut to 50 bytes, and two texts share it exactly if
their suffixes agree that far. Suffixes are not sorted all at once. A cover of sample places is
chosen by content: each 50-byte string picks the 24-byte string in it with the least hash, so
equal strings always pick the same place. The samples that more than one text holds are found
first; only suffixes around these go on, in one bucket for each sample. A bucket is sorted and
compared by itself, which bounds memory by the part of the corpus that a single sample repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes, stored

LENGTH = 50
SAMPLE = 24
BUCKETS = 2      # of samples, compared one after the other so that disks hold few suffixes at once
PIECE = 1 << 20  # suffixes of a text handled at once
_MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each place on, joined from power-of-two parts."""
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    part, size, done, out = (data.astype(np.uint64) + np.uint64(1)) * _MIX[0], 1, 0, None
    while done < length:
        if length & size:
            own = part[done:done + n]
            out = own if out is None else (out ^ (out >> np.uint64(29))) * _MIX[1] + own
            done += size
        if done < length:
            part = (part[:-size] ^ (part[:-size] >> np.uint64(31))) * _MIX[2] + part[size:]
            size *= 2
    return (out ^ (out >> np.uint64(32))) * _MIX[0]


def samples(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays (sample hash, first suffix, end of suffixes) of the runs that share a sample."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        hashes = string_hashes(data[at:at + PIECE + LENGTH - 1], SAMPLE)
        # The place in the low bits makes the first of equal samples win.
        least = (hashes & np.uint64(~(2 * PIECE - 1) & (1 << 64) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        size, width = 1, LENGTH - SAMPLE + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        places = (least[starts] & np.uint64(2 * PIECE - 1)).astype(np.int64)
        yield hashes[places].view(np.int64), starts + at, np.append(starts[1:], len(least)) + at


def _repeated_samples(docs: DataFrame) -> DataFrame:
    """(id, samples): the samples of each text that another row holds too."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in id_bytes(batch):
                for hashes, _, _ in samples(text):
                    own = np.unique(hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), key))],
                                                     names=["sample", "id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)  # the last row waits for its successor
        follows = False                    # whether it has the sample of the row before it
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            same = rows[0, 1:] == rows[0, :-1]
            keep = same | np.concatenate(([follows], same[:-1])) if len(same) else same
            found = rows[:, :-1][:, keep]
            follows = bool(same[-1]) if len(same) else follows
            rest = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["sample", "id"])
        if follows:
            yield pa.RecordBatch.from_arrays([pa.array(rest[0]), pa.array(rest[1])], names=["sample", "id"])

    found = (docs.select("id", "text").mapInArrow(_packed(sample), "sample long, id long")
             .repartition("sample").sortWithinPartitions("sample").mapInArrow(repeated, "sample long, id long"))
    return found.groupBy("id").agg(F.collect_set("sample").alias("samples"))


def _packed(produce):
    """``produce`` with its many small batches joined into a few large ones."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in produce(batches):
            waiting.append(batch)
            rows += batch.num_rows
            if rows > 50_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
    return packed


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated sample of a text, the bytes of all suffixes that picked it."""
    for batch in batches:
        keys, prints, wanted = (batch.column(i) for i in (0, 2, 3))
        for row, (key, text) in enumerate(id_bytes(batch)):
            repeated = np.sort(wanted[row].values.to_numpy())
            for hashes, start, end in samples(text):
                at = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                held = np.flatnonzero(repeated[at] == hashes)
                parts = [text[s:e + LENGTH - 1] for s, e in zip(start[held].tolist(), end[held].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[held]), pa.array(np.full(len(held), key)),
                     pa.array(np.full(len(held), prints[row].as_py())), pa.array(start[held]),
                     pa.array(parts, pa.binary())], names=["sample", "id", "print", "start", "part"])


def _held_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of bytes whose suffixes a smaller id holds, from rows sorted by sample, then id."""
    bucket, seen, owner = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        sample, key, prints, start = (batch.column(i).to_numpy() for i in range(4))
        parts = batch.column(4).to_pylist()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        hashes = string_hashes(np.frombuffer(b"".join(parts), np.uint8), LENGTH)
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(parts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        own = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + within]
        before = len(seen) if sample[0] == bucket else 0  # the last bucket of the batch before goes on
        own, ids = np.concatenate([seen[:before], own]), np.concatenate([owner[:before], key[row]])
        order = np.lexsort((ids, own))
        new = np.concatenate(([True], own[order[1:]] != own[order[:-1]]))
        least = np.empty(len(own), np.int64)
        least[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        bucket = sample[-1]
        firsts = order[new]
        in_last = np.concatenate([np.full(before, sample[0] == bucket), sample[row] == bucket])
        firsts = firsts[in_last[firsts]]
        hit = (least < ids)[before:]
        seen, owner = own[firsts], ids[firsts]
        edge = np.concatenate(([True], row[1:] != row[:-1]))
        begins = np.flatnonzero(hit & (edge | ~np.concatenate(([False], hit[:-1]))))
        ends = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False)))
        at = row[begins]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[at]), pa.array(prints[at]), pa.array(start[at] + within[begins]),
             pa.array(start[at] + within[ends] + LENGTH)], names=["id", "print", "from", "to"])


def _trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, with the number of bytes and runs removed."""
    for batch in batches:
        rows = []
        for row, (key, text) in enumerate(id_bytes(batch)):
            spans = batch.column(2)[row].values
            kept, end, removed, runs = [], 0, 0, 0
            if spans is not None:
                begins, ends = (np.sort(spans.field(i).to_numpy()) for i in (0, 1))
                # All spans are at least as long as any overlap, so sorted ends stay with their begins.
                first = np.concatenate(([True], begins[1:] > np.maximum.accumulate(ends)[:-1]))
                begins, ends = begins[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)]
                for a, b in zip(begins.tolist(), ends.tolist()):
                    kept.append(text[end:a])
                    end, removed, runs = b, removed + b - a, runs + 1
            kept.append(text[end:])
            rows.append((key, b"".join(kept), removed, runs))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
             pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int64())],
            names=["id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_removed, n_spans): every text without the bytes that earlier ones hold.

    A byte goes if a 50-byte string over it also starts in a row with a smaller id; ``kept`` has
    the remaining UTF-8 bytes, which may begin or end inside a character, and ``n_spans`` counts
    the maximal runs removed. All strings are judged on the input. A missing text counts as
    empty; rows that share an id never remove each other's bytes; a missing id is no smaller
    than any other, so its row stays whole and removes nothing. Other columns are ignored; an
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("print"))
    known = docs.filter("id is not null")
    repeated = stored(_repeated_samples(known), "repeated-samples")
    parts = []
    for bucket in range(BUCKETS):
        wanted = repeated.select("id", F.filter("samples", lambda s: F.pmod(s, F.lit(BUCKETS)) == bucket).alias("samples"))
        suffixes = known.join(wanted.filter("size(samples) > 0"), "id").mapInArrow(
            _packed(_suffixes), "sample long, id long, print long, start long, part binary")
        parts.append(stored(suffixes.repartition("sample").sortWithinPartitions("sample", "id")
                            .mapInArrow(_held_before, "id long, print long, `from` long, `to` long"), "repeated-spans"))
    spans = (reduce(DataFrame.unionAll, parts).groupBy("id", "print")
             .agg(F.collect_list(F.struct("from", "to")).alias("spans")))
    return (docs.join(spans, ["id", "print"], "left").select("id", "text", "spans")
            .mapInArrow(_trimmed, "id long, kept binary, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))
