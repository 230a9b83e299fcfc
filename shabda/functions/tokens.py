"""Tokens, word n-grams and per-document term frequencies as column expressions.

All of these stay row-local: a document is featurised without a shuffle, which keeps
empty and duplicate documents, and lets the same code run on an append-only stream.
Lambdas below only touch their own arguments, never an outer column, so Catalyst cannot
inline a costly expression into a per-element loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shabda.functions.text import WORD

# A token is a maximal run of two or more word characters.
TOKEN = rf"[{WORD}]{{2,}}"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str, pattern: str = TOKEN) -> Column:
    """Lower-case the text and extract the tokens in text order; null gives []."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0),
                       F.array().cast("array<string>"))


def _join_pair(a: Column, b: Column) -> Column:
    return F.concat(a, F.lit(" "), b)


def _ngrams(t: Column, min_n: int, max_n: int) -> Column:
    k = F.size(t)
    parts = []
    for n in range(min_n, max_n + 1):
        if n == 1:
            parts.append(t)
            continue
        length = F.greatest(k - F.lit(n - 1), F.lit(0))
        grams = F.slice(t, 1, length)
        for offset in range(1, n):
            grams = F.zip_with(grams, F.slice(t, offset + 1, length), _join_pair)
        parts.append(grams)
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def word_ngrams(tokens: Column | str, min_n: int = 1, max_n: int = 3) -> Column:
    """All n-grams for n in [min_n, max_n]: first the unigrams, then the bigrams, ...

    Each n-gram joins consecutive tokens with one space. Shorter documents simply yield
    fewer n-grams (a document with k tokens has max(k - n + 1, 0) n-grams of order n).

    The tokens are read many times, so they are bound to a lambda's argument: an expression
    that cleans and splits a text then runs once for each row.
    """
    return F.get(F.transform(F.array(_col(tokens)), lambda t: _ngrams(t, min_n, max_n)), F.lit(0))
