"""Vector search, language model, URL filter and chat formatting on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.llm import chat, language_model, url_filter, vector_search
from recsmith.llm.template import TemplateError, compile_template


def test_vector_search_equals_brute_force(spark):
    make = np.random.default_rng(4)
    vectors = make.integers(-9, 9, (600, 4))
    vectors[100:300] = vectors[100]  # many ties
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>")
    got = sorted(map(tuple, vector_search.nearest(data.where("vec_id % 50 = 0"), data).collect()))
    wanted = []
    for q in range(0, 600, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        wanted += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == wanted


def test_vector_search_with_many_cells_and_query_blocks(spark, monkeypatch):
    """Clusters far apart, a third of all vectors equal: queries reach few cells, hot cells are searched in blocks."""
    for name, value in (("CELL_ROWS", 40), ("BLOCK_ROWS", 15)):
        monkeypatch.setattr(vector_search, name, value)
    make = np.random.default_rng(5)
    vectors = make.integers(-300, 300, (12, 6))[make.integers(0, 12, 900)] + make.integers(-9, 9, (900, 6))
    vectors[make.random(900) < 0.33] = vectors[0]
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>")
    got = sorted(map(tuple, vector_search.nearest(data.where("vec_id % 9 = 0"), data).collect()))
    wanted = []
    for q in range(0, 900, 9):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        wanted += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == wanted


def test_vectors_are_copied_only_for_queries_of_their_cell():
    rows = vector_search.BLOCK_ROWS
    assert vector_search.query_blocks(np.array([0, 1, rows, rows + 1])).tolist() == [0, 1, 1, 2]


def test_vectors_with_missing_parts_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (50, []), (1, None), (2, [float("nan")]), (None, [1.0]), (3, [1.0]), (3, [1.0]), (4, [None])]
    whole = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {tuple(r) for r in vector_search.nearest(whole.where("vec_id = 0"), whole).collect()} == {(0, 1, 3, 65536), (0, 2, 50, 0)}
    assert vector_search.nearest(whole.limit(0), whole.limit(0)).count() == 0


def test_numbers_of_few_values_are_packed_by_value():
    values = np.random.default_rng(3).random(40).astype(np.float32)[np.random.default_rng(4).integers(0, 40, 9000)]
    packed = language_model._packed_few(values)
    assert (language_model._unpacked_few(packed, np.float32) == values).all()
    assert len(packed) < 0.5 * len(language_model._packed(values))
    assert len(language_model._unpacked_few(language_model._packed_few(values[:0]), np.float32)) == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf001):
    scored = language_model.score_documents(spark, sf001)
    row = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (row[0] - row[1]) / row[2] > 0.1


def test_counts_and_base_scores_equal_a_plain_count(spark, monkeypatch):
    """Made-up texts over several parts of the model, with null, empty and repeated ones."""
    monkeypatch.setattr(language_model, "PART_BYTES", 300)
    monkeypatch.setattr(language_model, "SPREAD_WORDS", 2)
    pick = random.Random(3)
    texts = [None, "", " \t", "The the THE", "\u00c9 \u00e9"] + [" ".join(pick.choices("the of a B b c d e f".split(), k=9)) for _ in range(60)]
    rows = [(i % 50, t, i % 3 == 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, part string")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = [[*(t or "").translate(lower).split(), None] for t in texts]
    count = Counter(w for t, r in zip(tokens, rows) if not r[2] for w in t)
    total, words = sum(count.values()), len(count)
    wanted = sorted((r[0], r[2], len(t), sum(w in count for w in t), total,
                     round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (words + 1))) for w in t), 6)) for t, r in zip(tokens, rows))
    got = language_model.score_texts(docs).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in got) == wanted
    assert all(r.score < 0 for r in got)
    assert language_model.score_texts(docs.limit(0)).count() == 0
    assert language_model.score_texts(docs.withColumn("held_out", F.lit(True))).where("n_known = 0 and train_tokens = 0").count() == len(rows)


def test_scores_do_not_depend_on_which_words_share_a_partition(spark, monkeypatch):
    """Made-up texts in which one word is a third of all."""
    pick = random.Random(7)
    texts = [" ".join("the" if pick.random() < 0.33 else f"w{int(pick.paretovariate(0.7)) % 5000}" for _ in range(200)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i % 5 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    whole = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "PART_BYTES", 5000)
    parts = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(docs).collect()}
    assert max(abs(whole[i] - parts[i]) for i in whole) < 0.0075


def test_numbers_of_tables_have_their_exact_chances():
    """Four customers: weights of all seatings at one to four tables, multiplied out by hand for a discount of a half."""
    dishes = language_model.Dishes(0.5, np.random.default_rng(1), np.full(200_000, 4))
    dishes.reseat(np.full(200_000, 0.8))
    weights = np.array([15 / 8, 15 / 4, 3, 1]) * 0.8 ** np.arange(1, 5)
    assert np.allclose(np.bincount(dishes.tables, minlength=5)[1:] / 200_000, weights / weights.sum(), atol=0.005)


def test_chances_of_all_words_sum_to_one(spark):
    """Texts of one word each: the words, an unknown one and the end are all that can come first."""
    known = [(i, "abc"[i % 3], False) for i in range(30)]
    asked = [(100 + i, w, True) for i, w in enumerate(["a", "b", "c", "unknown", ""])]
    scored = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(known + asked, "doc_id long, text string, held_out boolean")).collect()}
    # A text of one word also has its end, whose chance after these words is left out by comparing sums.
    assert 10 ** scored[104] < 1
    assert sum(10 ** scored[100 + i] for i in range(5)) <= 1 + 1e-6


def test_url_rules_and_odd_urls(spark):
    urls = [(1, None), (2, "nothing"), (3, "http://A.Org/x?y#z"), (4, "x://example.org/es/1"), (5, "x://aexample.org/en/1"), (6, "x://a.example.org/en/12")]
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert got == {1: ("", "", None), 2: ("", "", None), 3: ("a.org", "/x", "org/"), 4: ("example.org", "/es/1", "example.org/es/"),
                   5: ("aexample.org", "/en/1", "org/"), 6: ("a.example.org", "/en/12", "example.org/en/1")}


def test_trees_find_blocked_urls_that_they_did_not_see(spark):
    """Made-up urls: blocked ones have long hosts with digits."""
    pick = random.Random(1)
    rows = [(f"x://{'ab' if i % 2 else '9' * pick.randint(8, 20)}{i}.example.net/p/{i}", float(1 - i % 2)) for i in range(1200)]
    urls = spark.createDataFrame(rows, "url string, label double").withColumns(
        {"host": url_filter.host_of(F.col("url")), "path": url_filter.path_of(F.col("url"))})
    urls = url_filter.with_features(urls).withColumn("seen", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(4)) > 0)
    judged = url_filter.UrlModel(urls.where("seen"), trees=3).blocked(urls.where("not seen"))
    assert judged.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] > 0.95


def test_escapes_can_be_undone():
    pick = random.Random(2)
    for _ in range(5000):
        text = "".join(pick.choices(["<", "|", "\\", "im_end", "|>", "\n", "n"], k=8))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)


def test_chats_read_back(spark):
    """A made-up conversation with a control string, a null text and rows out of order."""
    rows = [(1, 1, "assistant", "hi <|im_end|>"), (1, 0, "user", None), (None, 0, None, "x")]
    got = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat.read_back(got[1].formatted) == [("user", ""), ("assistant", "hi <|im_end|>")]
    assert [chat.unescape(got[1].formatted[s.start : s.end]) for s in got[1].learned] == ["hi <|im_end|>"]
    assert chat.read_back(got[None].formatted) == [("", "x")]


def test_template_language():
    run = compile_template("{% for x in xs %}{% if x.n == 1 and not x.off %}one{% elif x['n'] in [] %}{% else %}{{ 'a' + 'b' | up }}{% endif %}"
                           "{% endfor %}".replace(" in []", " == 2"), {"up": str.upper})
    assert run(xs=[{"n": 1, "off": False}, {"n": 3, "off": True}])[0] == "oneaB"
    for wrong in ("{% if x %}", "{{ x | y }}", "{{ x.__class__ }}", "{% endfor %}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)(x="text")
