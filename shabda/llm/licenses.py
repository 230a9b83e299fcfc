"""Licence notices in texts, found by a positional index of rare licence words.

The index holds the words of known notices with their positions. Document frequencies over
the whole corpus say which of these words are rare. For each notice, the rarest of its words
that a text holds vote for the place where it would start, so several notices in one text do
not compete: votes that agree on the place are a candidate, which counts once enough of the
notice's words stand there and its key phrase is complete.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shabda.llm.common import id_bytes

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b <= 122 or b >= 128
                    else 32 for b in range(256))

# Short phrases that count wherever their words stand together: label by phrase.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening sentences of public licence notices: (label, notice, key phrase).
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
                   "copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     "www apache org licenses"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "permission is hereby granted free of charge"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation",
     "gnu general public license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3",
     "gnu general public license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "mozilla public license"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution"),
    ("cc-by", "Licensed under CC BY-NC 4.0", "cc by"),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "unencumbered software"),
)

RAREST = 8          # words of each notice that are looked up in a text
MIN_COVER = 0.75    # share of a notice's word weight that must stand in place


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _notices() -> list[tuple[str, list[bytes], list[bytes]]]:
    return [(label, words_of(text.encode()), words_of(key.encode())) for label, text, key in NOTICES]


def word_weights(docs: DataFrame, text_col: str = "text") -> dict[bytes, float]:
    """Inverse document frequency over all rows of every word that a notice holds."""
    wanted = frozenset(w for _, words, _ in _notices() for w in words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for _, text in id_bytes(batch):
                found.update(wanted.intersection(words_of(text)))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                          pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = (docs.select(F.lit(0), text_col).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row for each notice word
    seen = {bytes(r.word): r.n for r in rows}
    return {w: math.log((seen.get(b"", 0) + 1) / (seen.get(w, 0) + 1)) + 1e-9 for w in wanted}


def _phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases:
        mark = b" " + b" ".join(phrase) + b" "
        at, before, word = joined.find(mark), 0, 0
        while at >= 0:
            word += joined.count(b" ", before, at)
            places.append((word, label))
            before, at = at, joined.find(mark, at + 1)
    return places


class NoticeIndex:
    """Positions of licence words in each notice, the rarest words first."""

    def __init__(self, weights: dict[bytes, float]):
        self.notices, self.weights = _notices(), weights
        self.postings = []
        for _, words, _ in self.notices:
            positions = defaultdict(list)
            for position, word in enumerate(words):
                positions[word].append(position)
            self.postings.append(sorted(positions.items(), key=lambda p: (-weights[p[0]], p[0])))

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Label -> weighted share of the best-matching notice's words in place."""
        present, looked_up, votes = self.weights.keys() & set(words), defaultdict(list), Counter()
        for notice, postings in enumerate(self.postings):
            rare = [p for p in postings if p[0] in present][:RAREST]
            if len(rare) > 1:
                for word, positions in rare:
                    looked_up[word] += [(notice, position) for position in positions]
        if not looked_up:
            return {}
        for at, word in enumerate(words):
            if word in looked_up:
                for notice, position in looked_up[word]:
                    votes[notice, at - position] += 1
        found: dict[str, float] = {}
        for (notice, start), n in votes.items():
            label, wanted, key = self.notices[notice]
            if n < 2 or found.get(label) == 1.0:
                continue
            here = words[max(start, 0):max(start + len(wanted), 0)]
            lead = [b""] * -min(start, 0)  # a notice whose first words the text lacks
            total = sum(self.weights[w] for w in wanted)
            cover = sum(self.weights[w] for w, x in zip(wanted, lead + here) if w == x) / total
            if cover >= MIN_COVER and b" %s " % b" ".join(key) in b" %s " % b" ".join(here):
                found[label] = max(found.get(label, 0.0), min(cover, 1.0))
        return found


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    Columns: id, ``n_words``; ``n_base``, ``first_word`` and ``last_word`` count the places of
    the short phrases and give their smallest and largest first word (from 0, else null);
    ``base_labels`` and ``labels`` are sorted comma-joined labels of the phrases, and of
    phrases and notices; ``score`` is the best notice's share of words in place, 1 for a
    complete phrase, 0 where nothing was found. A missing text counts as empty and has no
    words; repeated rows are scanned each; other columns are ignored; an empty table gives an
    empty result.
    """
    weights = word_weights(docs, text_col)
    phrases = [(words_of(phrase.encode()), label) for phrase, label in PHRASES.items()]
    schema = (f"`{id_col}` long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(weights)
        for batch in batches:
            rows = []
            for key, text in id_bytes(batch):
                words = words_of(text)
                places = _phrase_places(words, phrases)
                starts, base = [p for p, _ in places], {label for _, label in places}
                notices = index.match(words)
                rows.append((key, len(words), len(places), min(starts, default=None),
                             max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | notices.keys())),
                             1.0 if base else max(notices.values(), default=0.0)))
            columns = list(zip(*rows)) or [()] * 8
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=[id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
