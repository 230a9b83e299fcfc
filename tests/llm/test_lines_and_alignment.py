"""Common lines and aligned tokens against plain versions. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import pytest

from shabda.llm import alignment, lines


def table(spark, rows):
    """Documents with further columns named like the operators' own."""
    return spark.createDataFrame([(k, t, "x", 7) for k, t in rows],
                                 "doc_id long, text string, lines string, n_a int")


def without_common(rows, least_documents, least_length):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").encode().lower().decode()

    texts = [(k, (t or "").split("\n")) for k, t in rows]
    found = Counter(k for _, ls in texts for k in set(map(key, ls)) if len(k) >= least_length)
    kept = [(k, ls, [x for x in ls if found[key(x)] < least_documents]) for k, ls in texts]
    return sorted(((k or 0), "\n".join(left), len(ls), len(ls) - len(left)) for k, ls, left in kept)


@pytest.mark.parametrize("least_documents, least_length", [(10, 1), (3, 4), (1, 0)])
def test_common_lines_match_a_plain_version(spark, least_documents, least_length):
    rng = random.Random(5)
    parts = ["Menu", " menu\t", "MENU", "É", "é", "", " ", "home | about", "\x85a", "a\r", "ÀB", "àb", "Àb"]
    rows = [(i, "\n".join(rng.choices(parts, k=rng.randrange(9)) + [str(rng.randrange(40))])) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "menu\n" * 20_000 + "end of 203"), (None, "menu\nx"), (None, None),
             (204, "same\nmenu"), (204, "same\nmenu"), (204, "other\nmenu")]
    found = lines.drop_common_lines(table(spark, rows), least_documents, least_length).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found) == without_common(
        rows, least_documents, least_length)


def test_no_documents_have_no_lines(spark):
    assert lines.drop_common_lines(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(rows, files):
    """Whole texts, every pair of tokens compared."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = {bytes([x]): c for c in map(chr, range(33, 400)) for x in range(256)
                if x < 128 and decoders.ByteLevel().decode([c]) == chr(x)}
    assert len(alphabet) == 128
    result = []
    for key, text in rows:
        whole = (" " + (text or "")).encode()
        found = a.encode(" " + (text or ""), add_special_tokens=False) if text else None
        ids_a, ids_b = (found.ids, b.encode(text)) if text else ([], [])
        spell_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if b"".join(spell_b) != whole:
            ids_a, ids_b, spell_b = [], [], []
        sizes_a = [sum(1 for _ in t) for t in (found.tokens if ids_a else [])]  # one character a byte
        ends_a, ends_b = [sum(sizes_a[:i + 1]) for i in range(len(ids_a))], []
        for s in spell_b:
            ends_b.append((ends_b or [0])[-1] + len(s))
        links = [(x, y) for x, ex, sx in zip(ids_a, ends_a, sizes_a) for y, ey, sy in zip(ids_b, ends_b, spell_b)
                 if ex - sx < ey and ey - len(sy) < ex]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, before = [], 0
        for cut in cuts:
            groups.append(",".join(str(x) for x, e in zip(ids_a, ends_a) if before < e <= cut) + "|"
                          + ",".join(str(y) for y, e in zip(ids_b, ends_b) if before < e <= cut))
            before = cut
        result.append((key, ids_a, ids_b, ";".join(groups), len(groups), links))
    held = Counter(pair for *_, links in result for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return sorted((key, len(x), len(y), n, len(links), groups, sum(held[p] == most[p[0]] for p in links),
                   sum(held[p] for p in links)) for key, x, y, groups, n, links in result)


@pytest.mark.parametrize("broadcast", [200_000, 20])
def test_alignment_matches_a_plain_version(spark, files, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", "\t", "wordings", "é", "日本", "\U0001f600", "'s", "12", ".", "\x1c", "　", "\xa0", "</s>",
             "<|endoftext|>", "<0x0A>", "ሴ", " a", " the", " of", " Th", "\x00", "ﬁ"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 30)))) for i in range(250)]
    rows += [(300, None), (301, ""), (302, " "), (303, "a ▁ b"), (304, "the same"), (304, "the same"), (305, "x" * 700)]
    aligned = alignment.with_link_support(alignment.aligned_tokens(table(spark, rows), *files)).collect()
    assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum)
                  for r in aligned) == plain_alignment(rows, files)


def test_no_documents_have_no_tokens(spark, files):
    assert alignment.with_link_support(alignment.aligned_tokens(table(spark, []), *files)).count() == 0
