"""Words that are one letter apart, and the more usual spelling each of them leads to.

One letter more, less or other changes a word's letter counts by at most one up and one down.
Words are therefore points in a space of letter counts, one k-d tree for each word length. Its
upper part deals the words out to tasks and its lower part is built inside them. A search goes
down every branch whose box lies within that distance, in the tree of its own length and in
that of the words one letter longer; words found there are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import ascii_lower, stored

# Letters are counted by their code point modulo this. Two letters may share a count: that
# finds more words to compare, never fewer.
COUNTED = 97
# The upper trees are laid out over a sample of at most so many words. It only balances the
# tasks; every word is dealt out and searched.
LAYOUT_WORDS = 100_000
CELL_WORDS = 5_000
LEAF_WORDS = 24
QUERY_ROWS = 20_000

# A leaf is its number; a branch is (letter, most of it on the left side, left, right).
Tree = int | tuple


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    n = len(codes)
    places = codes % COUNTED + np.arange(n, dtype=np.int64)[:, None] * COUNTED
    return np.bincount(places.ravel(), minlength=n * COUNTED).reshape(n, COUNTED).astype(np.int32)


def grow(counts: np.ndarray, most: float) -> tuple[Tree, list[np.ndarray]]:
    """A k-d tree with at most ``most`` rows in a leaf, and the rows of each leaf.

    Branches cut where the two sides are most even. Rows with equal counts stay together,
    however many they are.
    """
    leaves: list[np.ndarray] = []

    def split(rows: np.ndarray) -> Tree:
        if len(rows) > most:
            here = counts[rows]
            middle = np.median(here, axis=0).astype(np.int32)
            cuts = np.concatenate([middle, middle - 1])
            share = np.concatenate([(here <= middle).mean(axis=0), (here < middle).mean(axis=0)])
            best = int(np.argmin(np.abs(share - 0.5)))
            if 0 < share[best] < 1:
                letter, cut = best % COUNTED, int(cuts[best])
                left = here[:, letter] <= cut
                return letter, cut, split(rows[left]), split(rows[~left])
        leaves.append(rows)
        return len(leaves) - 1

    return split(np.arange(len(counts))), leaves


def reach(tree: Tree, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows that come into its box by at most so many letters more and fewer."""
    n = len(counts)
    todo = [(tree, np.arange(n), np.full(n, more), np.full(n, fewer))]
    while todo:
        node, rows, up, down = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, cut, left, right = node
        over = counts[rows, letter] - cut
        to_left, to_right = np.maximum(over, 0), np.maximum(1 - over, 0)
        go = to_left <= down
        todo.append((left, rows[go], up[go], (down - to_left)[go]))
        go = to_right <= up
        todo.append((right, rows[go], (up - to_right)[go], down[go]))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each pair of rows, whether one changed or, between two lengths, one added letter parts them."""
    if short.shape[1] == long.shape[1]:
        return (short[:, None] != long[None]).sum(axis=2, dtype=np.int32) == 1
    same_head = np.logical_and.accumulate(short[:, None] == long[None, :, :-1], axis=2).sum(axis=2)
    same_tail = np.logical_and.accumulate((short[:, None] == long[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return same_head + same_tail >= short.shape[1]


def near_rows(queries: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query rows, word rows) of all pairs one letter apart; words are as long or one letter longer."""
    tree, leaves = grow(letter_counts(words), LEAF_WORDS)
    fewer = int(queries.shape[1] == words.shape[1])
    for start in range(0, len(queries), QUERY_ROWS):
        block = queries[start:start + QUERY_ROWS]
        for leaf, rows in reach(tree, letter_counts(block), 1, fewer):
            at, word = np.nonzero(one_letter_apart(block[rows], words[leaves[leaf]]))
            yield rows[at] + start, leaves[leaf][word]


def _layout(counted: DataFrame) -> dict[int, Tree]:
    """The upper tree of every word length."""
    total = counted.count()
    share = min(1.0, LAYOUT_WORDS / 2 / max(total, 1))
    sample = counted.filter(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share * 1_000_000).limit(LAYOUT_WORDS)
    by_length: dict[int, list[str]] = {}
    for row in sample.select("word").toLocalIterator():
        by_length.setdefault(len(row.word), []).append(row.word)
    return {n: grow(letter_counts(letters(words)), max(CELL_WORDS * share, 1))[0] for n, words in by_length.items()}


def near_words(counted: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``counted`` words one letter apart, in both directions.

    ``counted`` holds distinct words and their counts ``n``.
    """
    trees = _layout(counted)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word as an entry of its own cell and as a query of every cell within reach."""
        for batch in batches:
            words = batch.column(0)
            sizes = np.array([len(w) for w in words.to_pylist()])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                counts = letter_counts(letters(words.take(pa.array(rows)).to_pylist()))
                for length, more, fewer, is_query in ((size, 0, 0, False), (size, 1, 1, True), (size + 1, 1, 0, True)):
                    for cell, found in reach(trees.get(int(length), 0), counts, more, fewer):
                        there = batch.take(pa.array(rows[found]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), x), t) for x, t in
                             ((length, pa.int32()), (cell, pa.int32()), (is_query, pa.bool_()))] + there.columns,
                            names=["length", "cell", "is_query", "word", "n"])

    def search(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        entries, queries = table.filter(pa.array(~is_query)), table.filter(pa.array(is_query))
        found = [entries.slice(0, 0).select(["word", "word", "n"]).rename_columns(names)]
        if len(entries):
            entered = letters(entries["word"].to_pylist())
            asked = queries["word"].to_pylist()
            sizes = np.array([len(w) for w in asked])
            for size in np.unique(sizes):
                here = np.flatnonzero(sizes == size)
                for at, to in near_rows(letters([asked[i] for i in here]), entered):
                    query, entry = queries.take(pa.array(here[at])), entries.take(pa.array(to))
                    found.append(pa.table([query["word"], entry["word"], entry["n"]], names))
                    if size < entered.shape[1]:  # the longer word does not search the shorter ones
                        found.append(pa.table([entry["word"], query["word"], query["n"]], names))
        return pa.concat_tables(found)

    names = ["word", "near", "near_n"]
    return (counted.select("word", "n").mapInArrow(deal, "length int, cell int, is_query boolean, word string, n long")
            .groupBy("length", "cell").applyInArrow(search, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) where ``forms`` (word, form) are followed to their end.

    Every round doubles the steps taken. Counts rise along the way, so ways are short.
    """
    ways = stored(forms.withColumnRenamed("form", "root"), "spelling-roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.drop("moved").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if not ways.filter("moved").head(1):
            return ways.drop("moved")


def word_counts(docs: DataFrame, pattern: str, least_length: int, least_count: int, text_col: str = "text") -> DataFrame:
    """(word, n): the matches of ``pattern`` in all texts, with A-Z in lower case."""
    found = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(pattern), F.lit(0))
    return (docs.select(F.explode(found).alias("word")).filter(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def spelling_variants(docs: DataFrame, pattern: str = "[A-Za-z\\u00C0-\\u00FF]+", least_length: int = 6,
                      least_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Words are matches of ``pattern`` with ``least_length`` characters or more that occur
    ``least_count`` times or more. Two words are near if one added, removed or changed
    character parts them. ``form`` is the most frequent near word (ties: the first in code-point
    order) if it is at least ``times`` as frequent as the word itself, else null. ``root`` is where
    following the forms ends; a word without a form is its own root. ``n_near`` counts the near words.

    Missing and empty texts hold no words; repeated rows count each time; other columns are
    ignored; an empty table gives an empty result. ``times`` must be above 1.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in a circle")
    counted = stored(word_counts(docs, pattern, least_length, least_count, text_col), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    usual = form_n >= F.col("n") * times
    rated = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, form_n).alias("form_n")), "near-words")
    roots = _roots(rated.filter("form is not null").select("word", "form"))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
