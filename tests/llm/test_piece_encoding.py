"""Sentence-piece encoding and decoding against the sentencepiece library."""

import hashlib

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from recsmith.llm.batches import tokenizer_file
from recsmith.llm.piece_encoding import PieceVocabulary, character_map, encode_and_decode_pieces, encode_pieces

SPEC = tokenizer_file("piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "Hello world", " two  spaces   and more    ", "▁mark ▁ of▁a space▁", "tab\tand\nline\n\nend\n",
    "zero\x00byte", "ünï© ﬁne ㌀ 🎉🎉 é 中文字", "<s> </s> <unk> <0x41>", "a" * 3000, "ab " * 2000, "1234567890", "　wide　",
    "½ ﷺ ①② Å", " ́x", "ﷺ  ﷺ", "​", "end ▁", "  nbsp ",
]


def with_rules(rule: str, **changes) -> bytes:
    """The vocabulary with the library's own character map of that name."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(SPEC)
    normalizer = sentencepiece_model_pb2.NormalizerSpec()
    normalizer.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    for name, value in changes.items():
        setattr(normalizer, name, value)
    model.normalizer_spec.CopyFrom(normalizer)
    return model.SerializeToString()


SPECS = {
    "identity": SPEC,
    "nmt_nfkc": with_rules("nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True),
    "nmt_nfkc, all spaces": with_rules("nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=False),
    "nfkc_cf, no first space": with_rules("nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False),
}


@pytest.mark.parametrize("name", SPECS)
def test_ids_texts_and_spans_equal_the_library(name):
    library = sentencepiece.SentencePieceProcessor(model_proto=SPECS[name])
    mine = PieceVocabulary(SPECS[name])
    ids, starts = mine.encode(pa.array(TEXTS))
    bare, _ = mine.encode(pa.array(TEXTS), end=False)
    decoded = mine.decode(ids)
    for text, own, short, start, back in zip(TEXTS, ids.to_pylist(), bare.to_pylist(), starts.to_pylist(), decoded):
        expected = library.encode(text or "", add_eos=True)
        assert own == expected and short == expected[:-1], repr(text)
        assert back == library.decode(expected), repr(text)
        source = (text or "").encode()
        surfaces = [source[a:b].decode() for a, b in zip(start, start[1:])]
        assert surfaces == [p.surface for p in library.encode(text or "", return_type="proto").pieces], repr(text)


def test_any_ids_decode_as_in_the_library():
    library, mine = sentencepiece.SentencePieceProcessor(model_proto=SPEC), PieceVocabulary(SPEC)
    lists = [[2, 1, 15043], [0, 15043, 0], [198, 131, 200], [229, 187, 15043], [], [29871], [29871, 29871, 15043], [2], [35, 15043]]
    assert mine.decode(pa.array(lists, pa.list_(pa.int32()))) == [library.decode(x) for x in lists]


def test_character_map_is_read_whole():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(rules.serialized_normalizer_spec())
    found = character_map(spec.precompiled_charsmap)
    assert len(found) > 5000 and found["ﬁ"] == "fi" and found["é"] == "é"
    assert character_map(b"") == {}


def test_documents_equal_the_library(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_proto=SPEC)
    folder = odd
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = encode_and_decode_pieces(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        assert row["n_bytes"] == len(texts[row["doc_id"]].encode())


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "x", 5)], "doc_id long, text string, ids string, starts int")
    made = encode_pieces(rows, SPEC)
    assert made.columns == ["doc_id", "text", "ids", "starts"] and made.first()["starts"] == [0, 1, 3]
    assert encode_pieces(rows.limit(0), SPEC).count() == 0
