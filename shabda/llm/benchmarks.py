"""Documents that hold benchmark items, found by latent semantic retrieval.

Texts become sequences of the benchmark's own words; others only keep their place. A randomised
singular value decomposition of TF-IDF passages, those of the corpus and of the benchmark with
equal weight, gives each word a place in a latent space. Windows as long as an item are compared
with it by cosine there, if they hold some of its rare words: whatever repeats most of an item
repeats some of those. Each candidate must then repeat most of the item's words in order, by
longest common subsequence, and most of its answer: the words of its last sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes, stored

BLOCK = 8        # windows start at every such word
PASSAGE = 4      # blocks of a passage in the decomposition
RANK = 96        # fewer dimensions let through many more windows that only share a topic
VOTES = 4        # rare words of an item that a window must hold, or all that it must repeat if fewer
PIECE = 1 << 15  # words of a text handled at once
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_SENTENCE = re.compile(rb"(?<=[.?!:])\s+")


def common_subsequence(a: list[int], b: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence, one bit for each place in ``a``.

    Returns 0 at once where too few words are shared for a length of ``least``.
    """
    known = set(a)
    shared = [word for word in b if word in known]
    if len(shared) < least:
        return 0
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in shared:
        held = row & places[word]
        row = (row + held | row - held) & full
    return len(a) - row.bit_count()


class Benchmark:
    """The items as word numbers (from 1), longest answer parts, and their vocabulary."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.number: dict[bytes, int] = {}
        self.items: list[tuple[int, list[int], list[int]]] = []
        for key, text in items:
            words = self.numbered(text)
            if words:
                answer = self.numbered(_SENTENCE.split(text.strip())[-1])
                self.items.append((key, words, answer or words))
        self.longest = max((len(words) for _, words, _ in self.items), default=0)

    def numbered(self, text: bytes) -> list[int]:
        return [self.number.setdefault(w, len(self.number) + 1) for w in _WORD.findall(text.lower())]


class RareWords:
    """For each word the items of which it is a rare one.

    Whoever repeats m of an item's n words repeats at least v of its n - m + v rarest. Windows in
    or next to which v such words stand are all that can match, and few others.
    """

    def __init__(self, items: list[list[int]], rarity: np.ndarray, least_share: float):
        pairs, votes = set(), []
        for i, words in enumerate(items):
            repeated = int(np.ceil(least_share * len(words) - 1e-6))
            votes.append(max(min(VOTES, repeated), 1))
            rarest = sorted(words, key=lambda w: (-rarity[w], w))[:len(words) - repeated + votes[-1]]
            pairs |= {(word, i) for word in rarest}
        word, self.item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.first = np.searchsorted(word, np.arange(len(rarity) + 1))
        self.size = np.array([-(-len(words) // BLOCK) for words in items], np.int64)
        self.votes = np.array(votes, np.int64)

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first block, item) of the windows in or next to which enough rare words of the item stand."""
        many = self.first[words + 1] - self.first[words]
        places = np.flatnonzero(many)
        many = many[places]
        item = self.item[np.repeat(self.first[words[places]] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        # A window is searched with two blocks before and after it.
        span = self.size[item] + 4
        starts = np.repeat(np.repeat(places // BLOCK, many) + 3 - np.cumsum(span), span) + np.arange(span.sum())
        inside = (starts >= 0) & (starts < len(words) // BLOCK)
        window, votes = np.unique((starts * len(self.size) + np.repeat(item, span))[inside], return_counts=True)
        start, item = np.divmod(window, max(len(self.size), 1))
        enough = votes >= self.votes[item]
        return start[enough], item[enough]


def chunks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, begins, ends, word numbers) of many short texts, or bounded parts of long ones, at a time.

    Every text starts a passage; parts of one text share ``overlap`` words.
    """
    keys, begins, ends, words, at = [], [], [], [], 0
    for batch in batches:
        for key, found in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = np.frombuffer(found.as_buffer(), np.int32)
            for start in range(0, max(len(found) - overlap, 1), PIECE):
                part = found[start:start + PIECE + overlap]
                keys.append(key)
                begins.append(at)
                ends.append(at + len(part))
                padded = -len(part) % (BLOCK * PASSAGE)
                words += [part, np.zeros(padded, np.int32)]
                at += len(part) + padded
                if at > PIECE:
                    yield np.array(keys), np.array(begins), np.array(ends), np.concatenate(words)
                    keys, begins, ends, words, at = [], [], [], [], 0
    if at:
        yield np.array(keys), np.array(begins), np.array(ends), np.concatenate(words)


def _passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, word, count) of every distinct known word of each passage."""
    known = np.flatnonzero(words)
    pairs, count = np.unique(known // (BLOCK * PASSAGE) << 32 | words[known], return_counts=True)
    return pairs >> 32, pairs & (1 << 32) - 1, count


def _sketch(found: tuple[np.ndarray, np.ndarray, np.ndarray], idf: np.ndarray, probe: np.ndarray,
            out: np.ndarray) -> None:
    """Add X'X probe for the unit-length TF-IDF rows X of some passages."""
    passage, word, count = found
    if not len(word):
        return
    weight = (1 + np.log(count)) * idf[word]
    first = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
    length = np.sqrt(np.add.reduceat(weight ** 2, first))
    sizes = np.diff(np.append(first, len(word)))
    weight = (weight / np.repeat(np.maximum(length, 1e-12), sizes)).astype(np.float32)[:, None]
    seen = np.repeat(np.add.reduceat(weight * probe[word], first, axis=0), sizes, axis=0) * weight
    order = np.argsort(word, kind="stable")
    word = word[order]
    edge = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    out[word[edge]] += np.add.reduceat(seen[order], edge, axis=0)


def latent_space(texts: DataFrame, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Vector of each benchmark word, its inverse document frequency included, and that frequency."""
    size = len(bench.number) + 1

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(size, np.int64)
        for *_, words in chunks(batches, 0):
            count += np.bincount(_passages(words)[1], minlength=size)
            count[0] += len(words) // (BLOCK * PASSAGE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(count)], names=["word", "n"])

    rows = texts.mapInArrow(frequency, "word long, n long").groupBy("word").agg(F.sum("n")).toArrow()
    found = np.zeros(size)
    found[rows[0].to_numpy()] = rows[1].to_numpy()
    idf = np.log((1 + found[0]) / (1 + found))
    idf[0] = 0
    probe = np.random.default_rng(7).normal(size=(size, RANK + 16)).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probe.shape)
        for *_, words in chunks(batches, 0):
            _sketch(_passages(words), idf, probe, total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["word", "row"])

    rows = (texts.mapInArrow(sketch, "word long, row array<double>").select("word", array_to_vector("row").alias("row"))
            .groupBy("word").agg(vector_to_array(Summarizer.sum(F.col("row"))).alias("row")).toArrow())
    corpus, own = np.zeros(probe.shape), np.zeros(probe.shape)
    corpus[rows["word"].to_numpy()] = np.array(rows["row"].to_pylist()).reshape(-1, probe.shape[1])
    for _, words, _ in bench.items:
        _sketch(_passages(np.array(words, np.int32)), idf, probe, own)
    # One pass suffices: the small middle matrix follows from the sketch and the probe alone.
    both = sum(y / max(np.abs(y).max(), 1e-12) for y in (corpus, own))
    basis, _ = np.linalg.qr(both)
    middle = np.linalg.lstsq((basis.T @ probe).T, (basis.T @ both).T, rcond=1e-8)[0]
    values, turn = np.linalg.eigh((middle + middle.T) / 2)
    return (idf[:, None] * (basis @ turn[:, np.argsort(-values)[:RANK]])).astype(np.float32), idf


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.6, least_share: float = 0.7,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """(id, item, cosine, share) for each document and benchmark item that it holds or rewords.

    ``share`` is that of the item's words which the document repeats in order within the
    item's length and two dozen words around; ``least_share`` of them are needed, and half of the answer's.
    Case and punctuation do not count. The benchmark is read whole into memory, as test sets are
    small. Missing texts and texts without words match nothing; rows that share an id are
    searched each and reported once for an item; an empty table gives an empty result.
    """
    bench = Benchmark([(r[0], (r[1] or "").encode()) for r in
                       benchmark.filter(F.col(item_col).isNotNull()).select(item_col, item_text_col)
                       .distinct().sort(item_col, item_text_col).collect()])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = [], []
            for key, text in id_bytes(batch):
                words = _WORD.findall(text.lower())
                keys.append(key)
                rows.append(np.fromiter((bench.number.get(w, 0) for w in words), np.int32, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(rows, pa.binary())],
                                             names=["id", "words"])

    texts = stored(docs.select(id_col, text_col).mapInArrow(number, "id long, words binary"), "benchmark-words")
    vectors, idf = latent_space(texts, bench)
    rare = RareWords([words for _, words, _ in bench.items], idf, least_share)
    wanted = np.array([vectors[words].sum(axis=0) for _, words, _ in bench.items]).reshape(-1, vectors.shape[1])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1), 1e-12)[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, begins, ends, words in chunks(batches, 2 * bench.longest):
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for start, member in zip(*(x.tolist() for x in rare.windows(words))):
                place, size = start * BLOCK, int(rare.size[member])
                window = vectors[words[place:place + size * BLOCK]].sum(axis=0)
                near = float(window @ wanted[member]) / max(float(np.linalg.norm(window)), 1e-6)
                if near < least_cosine:
                    continue
                item, text, answer = bench.items[member]
                row = np.searchsorted(begins, place, "right") - 1
                around = words[max(place - 2 * BLOCK, begins[row]):min(place + (size + 2) * BLOCK, ends[row])].tolist()
                least = least_share * len(text) - 1e-6
                key, share = int(keys[row]), common_subsequence(text, around, least) / len(text)
                if (share >= least_share and 2 * common_subsequence(answer, around) >= len(answer)
                        and share > found.get((key, item), (0, 0))[1]):
                    found[key, item] = near, share
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in found], pa.int64()) for i in (0, 1)]
                + [pa.array([v[i] for v in found.values()], pa.float64()) for i in (0, 1)],
                names=["id", "item", "cosine", "share"])

    matches = texts.filter("id is not null").mapInArrow(search, "id long, item long, cosine double, share double")
    return (matches.groupBy("id", "item").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "cosine", "share"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; see ``benchmark_matches``."""
    found = benchmark_matches(docs, benchmark, id_col=id_col, **options)
    return docs.join(found.select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
