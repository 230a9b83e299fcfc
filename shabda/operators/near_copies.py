"""Texts that are nearly equal to one of another set: MinHash signatures, banded, then an exact check.

The pieces of a text are its distinct runs of three characters; a shorter text is its own only
piece. Two texts are as similar as the share of their pieces, taken together, that both have.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, MinHashLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16 bands of 6 hashes: two texts share a band with a chance of 0.99 at a similarity of 0.8,
# of 0.2 at 0.5 and of 0.01 at 0.3.
BANDS, ROWS = 16, 6


def pieces(text: str) -> Column:
    """Distinct runs of three characters, or the whole text if it is shorter."""
    chars = F.split(text, "")
    pairs = F.zip_with(chars, F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.concat(a, b))
    runs = F.zip_with(pairs, F.slice(chars, F.lit(3), F.size(chars)), lambda a, b: F.concat(a, b))  # the last two are null
    return F.when(F.size(chars) < 3, F.array(text)).otherwise(F.array_distinct(F.array_compact(runs)))


def similarity(a: Column, b: Column) -> Column:
    """Shared pieces over distinct pieces in either."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _numbered(texts: DataFrame, name: str) -> DataFrame:
    """(name, text): texts with numbers in the same order, which stand for them in the bands."""
    return texts.sort("text").select(F.monotonically_increasing_id().alias(name), "text").checkpoint()


def _banded(texts: DataFrame, name: str) -> DataFrame:
    """(name, band): a text's number once for each band of its signature."""
    hashed = HashingTF(inputCol="_pieces", outputCol="_vector", numFeatures=1 << 24, binary=True).transform(
        texts.select(name, pieces("text").alias("_pieces")))
    signed = MinHashLSH(inputCol="_vector", outputCol="_hashes", numHashTables=BANDS * ROWS, seed=17).fit(
        hashed).transform(hashed)
    values = F.transform("_hashes", lambda h: F.get(vector_to_array(h), F.lit(0)))
    keys = F.array(*[F.xxhash64(F.lit(b), F.slice("_values", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    return signed.select(name, values.alias("_values")).select(name, F.explode(keys).alias("band"))


def nearly_equal(texts: DataFrame, others: DataFrame, least: float = 0.8) -> DataFrame:
    """(text, match, similarity) for the distinct ``text`` that have a match among ``others``.

    Both tables have a column ``text``; missing and empty texts take no part. Equal texts are
    always found, with similarity 1. Of those whose best match is less similar, about one in a
    hundred at 0.8 is missed, fewer above. Every similarity given is exact.

    A text is first compared with one text of each of its bands. Only those without a match so
    far meet all texts of their bands, so a group of many near copies isn't compared pair by pair.
    """
    left, right = (t.filter("text <> ''").select("text").distinct() for t in (texts, others))
    equal = left.join(right, "text", "left_semi").select("text", F.col("text").alias("match"), F.lit(1.0).alias("similarity"))
    new, known = _numbered(left.join(right, "text", "left_anti"), "new"), _numbered(right, "known")
    wanted = _banded(new, "new").checkpoint()
    offered = _banded(known, "known").join(wanted.select("band").distinct(), "band", "left_semi").checkpoint()

    def best(pairs: DataFrame) -> DataFrame:
        both = (pairs.select("new", "known").distinct().join(new, "new")
                .join(known.withColumnRenamed("text", "match"), "known")
                .select("new", "known", pieces("text").alias("_a"), pieces("match").alias("_b")))
        nearest = F.max(F.struct(similarity(F.col("_a"), F.col("_b")).alias("similarity"), "known"))
        return both.groupBy("new").agg(nearest.alias("best")).select("new", "best.known", "best.similarity").filter(
            F.col("similarity") >= least)

    one_each = offered.groupBy("band").agg(F.min("known").alias("known"))
    first = best(wanted.join(one_each, "band")).checkpoint()
    rest = best(wanted.join(first, "new", "left_anti").join(offered, "band"))
    near = first.unionByName(rest).join(new, "new").join(known.withColumnRenamed("text", "match"), "known")
    return equal.unionByName(near.select("text", "match", "similarity"))
