"""Token counts, licence and secret scans, text scores and vector search against brute force.

All texts and credentials are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shabda.llm import licenses, neighbours, ppm, secrets, token_counts

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "same"), (4, "same"), (5, "é ö   日本 \U0001f600 x"), (6, "long " * 30_000)]


def table(spark, rows):
    return spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id long, text string, tokens string, id string")


def test_token_counts_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    import sentencepiece

    path = f"{folder}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = ODD + [(7, "a<s>b </s> " * 9), (8, "x" * 9_000), (9, "ab\n\n  cd " * 4_000), (10, "日本語" * 3_000)]
    want = [(k, len((t or "").encode()), len(library.encode(t or ""))) for k, t in rows]
    found = token_counts.token_counts(table(spark, rows), path).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found)
    assert token_counts.token_counts(table(spark, []), path).count() == 0


def test_base_secrets_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["token=", "API_KEY: ", "apikey", "Passwd\" = '", "secret:", "AKIA", "AKIA" + "Z9" * 8, "deadbeef" * 3, "abc123", "é",
             " ", "\n", "=", "Q" * 20, "0f" * 12, "hunter42", "TOKEN  :  "]
    rows = ODD + [(100 + i, "".join(rng.choices(parts, k=30))) for i in range(60)]
    patterns = (("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 6),
                ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24))
    want = []
    for key, text in rows:
        spans = [(m.start(), i, m.end(), kind) for i, (kind, pattern, least) in enumerate(patterns)
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        n = Counter(s[3] for s in spans)
        want.append((key, n["assign"], n["access"], n["hex"], hashlib.sha256(listed.encode()).hexdigest()))
    found = secrets.secret_scan(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == sorted(want)
    assert secrets.secret_scan(table(spark, [])).count() == 0


def test_short_and_letter_only_secrets_are_found_by_format(spark):
    rng = random.Random(12)  # the keys are made up for the test
    words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "sen", "ror"], k=4)) for _ in range(300)]
    rows = [(i, f"{' '.join(rng.choices(words, k=20))} token={rng.randbytes(20).hex()}") for i in range(200)]
    short, letters = "7f3a90c1d2", "".join(rng.choices("abcdef", k=18))
    rows += [(900, f"{words[0]} {short} {words[1]}"), (901, f"{letters} {words[2]}"), (902, " ".join(words).upper())]
    found = {r.doc_id: r.spans for r in secrets.secret_scan(table(spark, rows)).collect()}
    at = len(words[0]) + 1
    assert (found[900], found[901], found[902]) == (f"format:{at}:{at + len(short)}", "format:0:18", "")
    assert not any("format" in found[i] for i in range(200))
    texts = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, rows)).collect()}
    assert (texts[900], texts[901]) == (f"{words[0]} [secret] {words[1]}", f"[secret] {words[2]}")


def test_licence_phrases_match_a_plain_search(spark):
    rng = random.Random(9)
    parts = ["CC", "by", "cc-by", "General", "public", "license", "all rights", "reserved.", "é", "all", "_", "7"]
    rows = ODD + [(100 + i, " ".join(rng.choices(parts, k=40))) for i in range(60)]
    want = []
    for key, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
                  if found[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want.append((key, len(found), len(places), min(starts, default=-1), max(starts, default=-1),
                     ",".join(sorted({label for _, label in places}))))
    got = licenses.license_scan(table(spark, rows)).na.fill(-1, ["first_word", "last_word"]).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == sorted(want)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in got)
    assert licenses.license_scan(table(spark, [])).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    notices = [text for _, text, _ in licenses.NOTICES]
    common = "Licensed under the Apache License, Version 2.0"
    rows = [(1, " and then ".join(notices))] + [(2 + i, f"{common} {i}") for i in range(30)]
    rows += [(50 + i, f"{common}. {text}") for i, text in enumerate(notices)] + [(90 + i, "plain words") for i in range(30)]
    found = {r.doc_id: set(r.labels.split(",")) for r in licenses.license_scan(table(spark, rows)).collect()}
    assert {label for label, _, _ in licenses.NOTICES} <= found[1]
    for i, (label, _, _) in enumerate(licenses.NOTICES):
        assert {label, "apache-2.0"} <= found[50 + i]


def test_text_scores(spark):
    rng = random.Random(10)
    names = ["".join(rng.choices("abcdef", k=4)) for _ in range(50)]
    rows = ODD + [(100 + i, " ".join(rng.choices(names, k=60))) for i in range(200)]
    rows += [(900 + i, "".join(rng.choices("ghijklmnop qrstuvwxyz", k=300))) for i in range(20)]
    held = {k: crc32(str(k).encode()) % 7 == 2 for k, _ in rows}
    tokens = [(k, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]) for k, t in rows]
    counts = Counter(w for k, ws in tokens if not held[k] for w in ws)
    n = sum(counts.values())
    want = sorted((k, len(ws), sum(w in counts for w in ws),
                   sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws)) for k, ws in tokens)
    got = sorted(ppm.language_model_scores(table(spark, rows)).collect(), key=lambda r: (r.doc_id, r.n_tokens))
    assert [(r.doc_id, r.n_tokens, r.n_known) for r in got] == [w[:3] for w in want]
    assert [r.base_score for r in got] == pytest.approx([w[3] for w in want])
    assert all(r.held_out == held[r.doc_id] and r.train_tokens == n and r.score <= 0 for r in got)
    familiar = [r.score for r in got if r.held_out and 100 <= r.doc_id < 300]
    strange = [r.score for r in got if r.held_out and r.doc_id >= 900]
    assert familiar and strange and max(strange) < min(familiar)
    # The model has read the others of these texts and knows them by their running bytes.
    assert max(strange) < min(r.score for r in got if not r.held_out and r.doc_id >= 900)
    assert ppm.language_model_scores(table(spark, [])).count() == 0


def spelling_costs(training, texts):
    """log10 probability of texts, byte by byte, with escapes from every context of up to five bytes."""
    edge, after = b"\xff", {}
    for other, n in training.items():
        whole = edge * 5 + other + edge
        for end in range(5, len(whole)):
            for start in range(end - 5, end + 1):
                after.setdefault(whole[start:end], Counter())[whole[end]] += n
    totals = []
    for text in texts:
        whole, total = edge * 5 + text + edge, 0.0
        for end in range(5, len(whole)):
            excluded = set()
            for start in range(end - 5, end + 1):
                seen = {s: n for s, n in after.get(whole[start:end], {}).items() if s not in excluded}
                n_all = sum(seen.values()) + len(seen)
                if whole[end] in seen:
                    total += math.log10(seen[whole[end]] / n_all)
                    break
                if seen:
                    total += math.log10(len(seen) / n_all)
                excluded |= seen.keys()
            else:
                total -= math.log10(256 - len(excluded))
        totals.append(total)
    return totals


def test_rare_words_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(ppm, "PART_BYTES", 4_000)
    rng = random.Random(13)
    words = ["".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=8)) for _ in range(60)] + ["the " * 20_000, "", "\u65e5\u672c", None]
    unseen = ["abcdeabcdeabcde", "thee", "zzz", "e\x00a", "Ab  ab\n", ""]
    rows = [(i, t, i >= len(texts)) for i, t in enumerate(texts + unseen)] + [(100, texts[0], False)]
    found = ppm.text_costs(spark.createDataFrame(rows, "row long, text string, held_out boolean")).collect()
    assert sorted(r.row for r in found) == [r[0] for r in rows]
    coded = {i: (t or "").lower().encode() for i, t, _ in rows}
    want = spelling_costs(Counter(coded[i] for i, _, held_out in rows if not held_out), [coded[r.row] for r in found])
    assert [r.cost for r in found] == pytest.approx(want)


def test_texts_are_taken_apart_in_small_pieces():
    texts = ["x" * 700_000] * 40 + [None, "", "y" * 5_000_000, "z"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    found = [p["text"].to_pylist() for p in ppm.pieces(iter([batch, batch.slice(0, 0)]))]
    assert [t for piece in found for t in piece] == texts
    sizes = [sorted(len(t or "") for t in piece) for piece in found]
    assert max(sum(but_longest) for *but_longest, _ in filter(None, sizes)) <= ppm.PIECE_BYTES


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "one two three four five six") for i in range(30)] + [(100, "six four two five three one")]
    score = {r.doc_id: r.score for r in ppm.language_model_scores(table(spark, rows)).collect()}
    assert score[100] < score[0] - 2


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(600, 12)).round(2)
    vectors[300:420] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (750, [0.0] * 12), (800, [float("nan")] + [1.0] * 11), (850, [None] + [1.0] * 11), (5, rows[5][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(found) == list(range(0, 600, 50))
    for query, near in found.items():
        score = unit @ unit[query]
        score[query] = -2
        order = np.lexsort((np.arange(600), -score.round(12)))[:5]
        assert [k for k, _ in near] == order.tolist()
        assert [s for _, s in near] == pytest.approx(score[order].tolist())
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_search_over_many_parts_recalls_neighbours(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 4_000)] + 0.4 * rng.normal(size=(4_000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, part_rows=200).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[::10] @ unit.T
    near[np.arange(400), np.arange(0, 4_000, 10)] = -2
    best = {(10 * q, int(i)) for q, row in enumerate(near) for i in np.argsort(-row)[:5]}
    assert len(found) == 2_000 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)
    few = [(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df.limit(3), F.lit(True)).collect()]
    assert sorted(few) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert neighbours.nearest_neighbours(df.limit(1), F.lit(True)).count() == 0


def test_routed_search_recalls_neighbours():
    rng = np.random.default_rng(12)
    rows = rng.normal(size=(40, 16))[rng.integers(0, 40, 3_000)] + 0.4 * rng.normal(size=(3_000, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    router = neighbours.Router(rows[:1_500], 8)
    order = router.ranked(rows)
    near = neighbours.neighbour_graph(rows)[:, :5]
    visited = (order[:, None, :router.visits] == order[:, 0][near][:, :, None]).any(axis=2)
    assert router.visits < 8 and visited.mean() >= 0.9


def test_scans_take_linear_time():
    """Texts of several megabytes full of matches; comparing every pair would take hours."""
    text = "token=abcdef12 deadbeefdeadbeefdeadbeef cc by plainword " * 60_000
    start = time.process_time()
    spans = secrets.pattern_spans(text)
    assert len(spans) == 120_000 and len(secrets._other_tokens(text, spans)) == 60_000
    places = licenses._phrase_places(licenses.words_of(text.encode()), [([b"cc", b"by"], "cc-by")])
    assert [p for p, _ in places[:2]] == [3, 9] and len(places) == 60_000
    assert time.process_time() - start < 20
