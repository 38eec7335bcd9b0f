"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from recsmith.llm.spelling import near_words, reduced_keys, spelling_variants, word_counts, word_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def made_up_words(n: int) -> dict[str, int]:
    """Random words of few letters with variants, ties, chains of forms and very long words."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abcé÷", k=draw.randint(7, 9))): draw.choice([2, 2, 3, 20, 30, 400]) for _ in range(n)}
    for length in (63, 64, 65, 66, 5000):
        words["x" * length] = 2 + length % 3
        words["x" * (length - 1) + "y"] = 50
    return words | {"chainaaa": 2, "chainaab": 20, "chainabb": 200, "chainbbb": 2000, "cchainbbb": 20_000, "alonelonely": 9}


@pytest.mark.parametrize("n", [0, 700])
def test_forms_equal_a_comparison_of_all_pairs(spark, n):
    counts = made_up_words(n)
    rows = word_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(rows) == len(counts) and found == expected(counts)


def test_pairs_are_found_once(spark):
    counts = made_up_words(500)
    pairs = [frozenset((r["a"], r["b"])) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]
    assert len(pairs) == len(set(pairs))


def test_keys_are_hashes_of_the_spelled_out_neighbours():
    """With a symbol for nearly each letter, the neighbours of a word are the reduced forms of its edits."""
    words = ["abcabca", "aabbccdd"]
    number, keys, own = reduced_keys(pa.array(words), 97, True)
    for i, word in enumerate(words):
        shorter = [word[:k] + word[k + 1 :] for k in range(len(word))]
        assert set(reduced_keys(pa.array(shorter), 97, False)[1]) <= set(keys[number == i])
    assert own.sum() == len(words) and len(set(zip(number, keys))) == len(keys)


def test_documents_with_odd_rows(spark):
    texts = [None, "", "  ", "Reading readiNg ÉTUDIANT étudiant reading-reading", "short", "Öffnung×÷abc öffnung×÷abc", "日本語reading語",
             "longword" * 40_000, "longword" * 40_000 + "s", "longword" * 40_000, "longword" * 40_000 + "s", "readings readings"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == counts
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(docs).collect()}
    assert {w: v[2:4] for w, v in found.items()} == {w: (n, int(w.startswith(("reading", "longword")))) for w, n in counts.items()}
    assert spelling_variants(docs.limit(0)).count() == 0
