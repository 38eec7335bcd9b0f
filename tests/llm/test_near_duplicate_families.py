"""Large families of texts around the similarity threshold, against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from recsmith.llm import near_duplicates as nd


def made_up_family(n: int, seed: int = 4) -> list[str]:
    """Variants of one text; some pairs are similar enough, most are just not."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(n):
        words = (texts[draw.randrange(len(texts))].split() if texts and i % 5 == 0 else list(base))
        for _ in range(1 if i % 5 == 0 else draw.choice([2, 3, 4])):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


def test_no_link_of_a_large_family_is_lost(spark, monkeypatch):
    texts = made_up_family(400) + ["w1 w2", "", "w1 w2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = nd.shingles(pa.array(texts))
    weight = nd.shingle_rarity(docs)[nd._cells(found.hashes)].astype(float)
    every = np.arange(len(texts))
    near = nd.similarities(found, weight, every, every) >= nd.SIMILARITY
    np.fill_diagonal(near, False)
    one, two = np.nonzero(near)
    assert 50 < len(one) < 0.2 * len(texts) ** 2
    for block, size in ((nd.BLOCK, nd.FAMILY_BYTES), (60, 20_000)):  # in one block, and in many
        monkeypatch.setattr(nd, "BLOCK", block)
        monkeypatch.setattr(nd, "FAMILY_BYTES", size)
        classes = {r["doc_id"]: r["class_id"] for r in nd.near_duplicate_classes(docs).collect()}
        assert all(classes[a] == classes[b] for a, b in zip(one.tolist(), two.tolist()))
        # Nothing else is joined: the classes are the connected parts.
        label = every.copy()
        while (new := np.minimum(label, np.where(near, label, len(label)).min(axis=1))).tolist() != label.tolist():
            label = new
        assert [classes[i] for i in range(400)] == label[:400].tolist()


def test_similarities_equal_those_of_single_pairs():
    texts = ["a b c d e f", "a b c d e f a b c d e f", "a b c d e g", "", "x", "a b c d e f a b c d e"]
    found = nd.shingles(pa.array(texts))
    rarity = np.linspace(1, 2, nd.CELLS).astype(np.float32)
    every = np.arange(len(texts))
    got = nd.similarities(found, rarity[nd._cells(found.hashes)].astype(float), every[1:], every)
    for i, row in zip(every[1:], got):
        assert np.allclose(row, nd._similarities(pa.array([texts[i]] * len(texts)), pa.array(texts), rarity), atol=1e-6)


def test_spanning_links_connect_all_and_are_few():
    random_places = np.random.default_rng(1).random((30, 40)) < 0.03
    row, column = nd.spanning_links(random_places)
    assert random_places[row, column].all() and len(row) < 70

    def parts(pairs):
        label = np.arange(70)
        for _ in range(70):
            for a, b in pairs:
                label[a] = label[30 + b] = min(label[a], label[30 + b])
        return label.tolist()

    assert parts(list(zip(row, column))) == parts(np.argwhere(random_places).tolist())


def test_only_marked_texts_are_fetched(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "cast(id as string) as text", "id * 13001 as mark")
    wanted = docs.where("doc_id % 100 = 3").select("mark")
    assert sorted(r["doc_id"] for r in nd.marked(docs, wanted).collect()) == list(range(3, 5000, 100))
    assert nd.marked(docs, wanted.limit(0)).count() == 0
