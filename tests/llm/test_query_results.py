"""Returned columns of queries over a documents table, against libraries and plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from recsmith.llm import byte_bpe, language_model, packing, piece_counts, piece_encoding, quality
from recsmith.llm.batches import tokenizer_file

QUERIES = [byte_bpe.encode_and_decode, language_model.score_documents, packing.pack_documents, piece_counts.document_token_counts,
           piece_encoding.encode_and_decode_pieces, quality.document_quality]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up: plain prose, marks only, repeated phrases and lines, blanks, other scripts, and a long text.
TEXTS = {
    1: " ".join(f"word{i} and" for i in range(60)), 2: "# | $ % " * 40 + " ".join(f"w{i}" for i in range(60)), 3: "one two three " * 40,
    4: None, 5: "", 6: " \n\t ", 7: "日本 🙂 <|endoftext|> <s>\r\nÉté", 8: "same line\n" * 3 + "other", 9: "The the THE end", 10: "long text " * 5000,
    11: "the end",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "a", 1) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score int").write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [q(spark, str(tmp_path)).count() for q in QUERIES] == [0] * len(QUERIES)


def test_byte_level_digests(spark, folder):
    library, got = Tokenizer.from_str(tokenizer_file(byte_bpe.VOCABULARY).decode()), by_id(byte_bpe.encode_and_decode(spark, folder))
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_token_counts_and_limit(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(piece_counts.VOCABULARY))
    got = by_id(piece_counts.document_token_counts(spark, folder))
    for i, text in TEXTS.items():
        n = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 4096)


def test_checksums_of_packed_pieces(spark, folder):
    library = Tokenizer.from_str(tokenizer_file(packing.VOCABULARY).decode())
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in TEXTS.items()}
    pieces = packing.pack_documents(spark, folder).collect()
    for p in pieces:
        assert (p.doc_tokens, p.ids_crc32) == (len(ids[p.doc_id]), zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def test_quality_verdicts(spark, folder):
    got = by_id(quality.document_quality(spark, folder))
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        often = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) for k in range(3) if often[tuple(words[j : j + 3])] > 1}
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert {i for i, r in got.items() if r.kept} == {1}


def test_base_scores_of_texts(spark, folder):
    tokens = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [" "] for i, t in TEXTS.items()}
    held_out = {i for i in TEXTS if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    n, got = sum(counts.values()), by_id(language_model.score_documents(spark, folder))
    assert held_out and {i for i, r in got.items() if r.held_out} == held_out
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
