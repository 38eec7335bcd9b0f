"""Text operators against libraries, brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from recsmith.llm import byte_bpe, line_dedup, near_duplicates, packing, piece_counts, quality
from recsmith.llm.batches import tokenizer_file
from recsmith.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up: blanks of all kinds, marks, scripts and strings that vocabularies treat specially.
PARTS = [" ", "  ", "a", "the", "A", "é", "\n", "\t", "\r\n", "!", "'s", "1", "²", "\u00a0", "\u3000", "\x85", "\x1c", "\x0b",
         "日本", "🙂", "<|endoftext|>", "<s>", "<unk>", "<0x0A>", "▁", "aaaa", "\x00", "...", "#", "|"]
SCHEMA = "doc_id long, text string, source string, row int, runs string, node string"


def made_up_texts(n: int, parts: list[str] = PARTS) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(n)]


def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns named like the operators' own."""
    long = "\n".join(f"line {i} " + "word " * 12 for i in range(300))
    rows = [(1, long), (1, long), (2, long + "\nend"), (3, None), (4, ""), (None, "no id"), (5, "a " * 3000), (6, "x"), (6, "y"), (7, None)]
    return spark.createDataFrame([(*r, None, 1, "r", None) for r in rows], SCHEMA)


def test_byte_bpe_equals_the_library_and_decodes_exactly():
    spec = tokenizer_file(byte_bpe.VOCABULARY)
    texts = [*made_up_texts(5000), "", "a" * 3000, " " * 999]
    ids = byte_bpe.byte_bpe(spec).encode(pa.array([*texts, None]))
    expected = Tokenizer.from_str(spec.decode()).encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in ids] == [*(e.ids for e in expected), []]
    assert byte_bpe.byte_bpe(spec).decode(pa.array([i.tobytes() for i in ids])) == [*texts, ""]


def test_piece_counts_equal_the_library():
    spec = tokenizer_file(piece_counts.VOCABULARY)
    texts = [*made_up_texts(5000), "", "a" * 3000, " " * 999]
    expected = sentencepiece.SentencePieceProcessor(model_proto=spec).encode(texts)
    assert piece_counts.PieceCounter(spec).count_all(pa.array([*texts, None])).tolist() == [*map(len, expected), 0]


def test_packing_covers_each_token_once_without_gaps(spark):
    docs = odd_documents(spark)
    spec = tokenizer_file(packing.VOCABULARY)
    pieces = packing.pack_texts(docs.where("doc_id != 1"), spec, size=64, windows=4).collect()
    encode = Tokenizer.from_str(spec.decode()).encode
    texts = {(r.doc_id, r.text or "") for r in docs.where("doc_id != 1").collect()}
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        found.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    wanted = Counter()
    for doc_id, text in texts:
        wanted[doc_id] += len(encode(text, add_special_tokens=False).ids) + 1
    assert Counter({d: sum(p.length for p in pieces if p.doc_id == d) for d in wanted}) == wanted
    by_sequence = {}
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).lognormal(6, 1, 5000).astype(int) + 1
    packer = packing.Packer(1024, 64, 0)
    for i, n in enumerate(lengths):
        packer.add(i, np.zeros(n, "<u4"))
    packer.finish()
    assert 1 - lengths.sum() / (packer.sequence * 1024) < 0.02


def test_quality_measures_equal_brute_force():
    texts = made_up_texts(2000, [" ", "a ", "the ", "a the a\n", "\n", "\t", "#", "é ", "日本 ", "\x1c", "!"])
    found = quality.Texts(pa.array(texts))
    got = zip(found.n_words.tolist(), found.word_chars.tolist(), found.n_symbols.tolist(), found.lines[1].tolist(), found.n_repeat_words.tolist())
    for text, measures in zip(texts, got):
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often, marked = Counter(windows), set()
        for i, w in enumerate(windows):
            if often[w] > 1:
                marked |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert measures == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked))


def test_rule_order_changes_no_verdict():
    texts = quality.Texts(pa.array([t * 9 for t in made_up_texts(300)]))
    rows = np.arange(300)
    assert quality.cascade(texts, rows, quality.RULES).tolist() == quality.cascade(texts, rows, quality.RULES[::-1]).tolist()


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(["first part " * 10, "second part " * 10, "third part " * 10])
    rows = [(1, f"own one\n{passage}\nend one"), (2, f"own two\n{passage}\nend two"), (3, "first part " * 10), (4, passage)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "own two\nend two", 3: rows[2][1], 4: ""}


def test_near_copies_share_a_class(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(pick.choices(words, k=300)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, t.replace(t.split()[150], "other")) for i, t in enumerate(texts[:10])]
    rows += [(200 + i, texts[0]) for i in range(50)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: i for i in range(30)}, **{100 + i: i for i in range(10)}, **{200 + i: 0 for i in range(50)}}


def test_a_passage_has_one_fingerprint_whatever_stands_before_it():
    """Made-up lines of 30 words; some are blank."""
    pick = random.Random(6)
    lines = ["", "", *(f"{w} " * 30 for w in "abcdefgh")]
    for _ in range(2000):
        text = [line.strip() for line in pick.choices(lines, k=6)]
        for place, windows in line_dedup.line_windows("\n".join(text)).items():
            for _, first, last in windows:
                wanted = min((x for x in text[first : last + 1] if x), key=lambda x: xxhash.xxh3_128_digest(x))
                assert text[place] == wanted


def test_no_near_copy_is_lost_among_texts_with_the_same_passage(spark):
    """Made-up pairs of near copies. All texts share a passage, so they meet in large buckets."""
    pick = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(200))
    texts = []
    for i in range(200):
        own = [f"o{i}x{k}" for k in range(20)]
        at = pick.randrange(12)
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join([*own[:at], *(f'n{i}x{k}' for k in range(8)), *own[at + 8 :]])}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    rarity = near_duplicates.shingle_rarity(docs)
    bands, _ = near_duplicates._bands(near_duplicates.shingles(pa.array(texts)), rarity, near_duplicates.Sampler(100))
    one, two = np.triu_indices(len(texts), 1)
    met = (bands[one] == bands[two]).any(axis=1)
    one, two = one[met], two[met]
    near = near_duplicates._similarities(pa.array(texts).take(pa.array(one)), pa.array(texts).take(pa.array(two)), rarity) >= 0.8
    assert near.sum() > 100
    assert [(a, b) for a, b in zip(one[near].tolist(), two[near].tolist()) if got[a] != got[b]] == []


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(51, 80)] + [(30, 30)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 21)}, **{i: 50 for i in range(50, 80)}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, name, stage):
    docs = odd_documents(spark)
    done = stage(spark, docs, "")
    assert done.count() or name == "quality rules"
    if name != "packing":
        assert done.columns == docs.columns
    assert stage(spark, docs.limit(0), "").count() == 0


def test_checksum_matches_zlib(spark, sf0001):
    row = packing.pack_documents(spark, sf0001).where("start = 0").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    ids = Tokenizer.from_str(tokenizer_file(packing.VOCABULARY).decode()).encode(text, add_special_tokens=False).ids + [0]
    assert row.ids_crc32 == zlib.crc32(np.array(ids[: row.length], "<u4").tobytes())


def test_packing_encodes_few_texts_at_a_time(spark, monkeypatch):
    encoded = []

    def encode(texts):
        encoded.append(sum(map(len, texts.to_pylist())))
        return [np.zeros(1, "<u4")] * len(texts)

    docs, context = MagicMock(), MagicMock()
    context.get.return_value.partitionId.return_value = 0
    packing.pack_texts(docs, b"")
    run = docs.select.return_value.mapInArrow.call_args.args[0]
    monkeypatch.setattr(packing, "TaskContext", context)
    monkeypatch.setattr(packing, "byte_bpe", lambda spec: MagicMock(encode=encode))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": ["x" * 2**20] * 12})
    assert sum(part.num_rows for part in run([batch])) == 12
    assert sum(encoded) == 12 << 20 and max(encoded) <= 4 << 20
