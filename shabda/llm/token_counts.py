"""Token counts of whole texts under a public tokenizer file.

Texts are cut at boundaries no token can cross, so the counts of the parts add up to the
count of the text. Parts repeat heavily (they are mostly single words), hence each batch
encodes every distinct unseen part once and looks the others up. Only lengths leave the
worker. Batches hold a fixed number of text bytes, whatever the number of rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shabda.llm.common import id_texts

BATCH_BYTES = 2_000_000
CACHED_PARTS = 300_000

# A single space between two other characters. The second character in the class is the
# mark with which sentencepiece writes spaces; a text may hold it literally.
_SINGLE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
# Before a space that stands between two letters: byte-level and word-level vocabularies
# keep such a space with the following word.
_BEFORE_WORD = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])")


def _sentencepiece_lengths(model: bytes) -> tuple[Callable, Callable]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    crossing = any("▁" in p.lstrip("▁") for p in pieces)
    prefixed = processor.encode("a b") == processor.encode("a") + processor.encode("b")

    def split(text: str) -> list[str]:
        if crossing or not prefixed:
            return [text]
        if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return _SINGLE_SPACE.split(text)
        return text.split(" ")

    return split, lambda parts: map(len, processor.encode(parts, num_threads=1))


def _tokenizers_lengths(model: bytes) -> tuple[Callable, Callable]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (_BEFORE_WORD.split,
            lambda parts: map(len, tokenizer.encode_batch(parts, add_special_tokens=False)))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer_path`` names a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file on
    the machine that submits the job; its bytes travel with the tasks. No begin, end or
    padding tokens are added and nothing is truncated. A missing or empty text has no bytes
    and no tokens; repeated rows are each counted; other columns are ignored; an empty table
    gives an empty result.
    """
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    load = _tokenizers_lengths if tokenizer_path.endswith(".json") else _sentencepiece_lengths

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, lengths = load(model)
        known: dict[str, int] = {}

        def flush(rows: list[tuple[int, int, list[str]]]) -> pa.RecordBatch:
            if len(known) > CACHED_PARTS:
                known.clear()
            new = list({part for row in rows for part in row[2]} - known.keys())
            known.update(zip(new, lengths(new)))
            totals = [sum(map(known.__getitem__, parts)) for _, _, parts in rows]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([r[1] for r in rows], pa.int64()), pa.array(totals, pa.int64()),
                 pa.array([t > limit for t in totals], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

        for batch in batches:
            rows, size = [], 0
            for key, text in id_texts(batch):
                n_bytes = len(text.encode())
                rows.append((key, n_bytes, split(text)))
                size += n_bytes
                if size >= BATCH_BYTES:
                    yield flush(rows)
                    rows, size = [], 0
            if rows:
                yield flush(rows)

    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` long, n_bytes long, n_tokens long, over_limit boolean")
