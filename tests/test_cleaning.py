"""Cleaning and reviewer behaviour on small hand-built rating tables (made up for the tests)."""

from __future__ import annotations

from recsmith.operators import cleaning, sampling

SCHEMA = "item_key string, user_key string, rating float, ts bigint"


def test_newest_rating_wins_and_ties_go_to_larger_rating(spark):
    rows = [("i", "u", 5.0, 1), ("i", "u", 3.0, 2), ("i", "u", 4.0, 2), ("j", "u", 2.0, 7), ("j", "u", 2.0, 7)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {(r.user_key, r.item_key): (r.rating, r.ts) for r in cleaning.latest_rating(df).collect()}
    assert out == {("u", "i"): (4.0, 2), ("u", "j"): (2.0, 7)}


def test_latest_rating_is_idempotent(spark):
    rows = [("i", "u", 5.0, 1), ("i", "u", 3.0, 2), ("k", "", 1.0, 3), ("k", " u", 2.0, 3)]
    once = cleaning.latest_rating(spark.createDataFrame(rows, SCHEMA))
    twice = cleaning.latest_rating(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_incomplete_rows_are_dropped_but_empty_keys_stay(spark):
    rows = [("i", None, 4.0, 1), ("i", "u", float("nan"), 1), ("i", "u", None, 1), ("i", "u", 4.0, None),
            ("i", "", 4.0, 1), ("", "u", 0.0, 1)]
    kept = cleaning.complete_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.item_key, r.user_key) for r in kept) == [("", "u"), ("i", "")]


def test_time_dispersion(spark):
    rows = [("i", "one", 4.0, 100), ("i", "three", 4.0, 0), ("j", "three", 4.0, 10), ("k", "three", 4.0, 20)]
    out = {r.user_key: (r.n_ratings, r.ts_stddev) for r in cleaning.user_time_dispersion(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"one": (1, 0.0), "three": (3, 10.0)}


def test_rating_shares(spark):
    rows = [("a", "u", 5.0, 1), ("b", "u", 5.0, 1), ("c", "u", 4.0, 1), ("d", "w", 4.5, 1)]
    out = {r.user_key: r for r in cleaning.user_rating_shares(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out["u"].pct_5, out["u"].pct_4, out["u"].pct_0) == (66.67, 33.33, 0.0)
    assert out["w"].n_ratings == 1 and sum(out["w"][f"pct_{v}"] for v in range(6)) == 0.0


def _burst(user, n, spread_seconds):
    return [(f"i{k}", user, float(1 + k % 5), 1_600_000_000 + (k * spread_seconds) // max(n - 1, 1)) for k in range(n)]


def test_burst_rule_needs_more_than_fifty_rows(spark):
    rows = _burst("fifty", 50, 3600) + _burst("fiftyone", 51, 3600) + _burst("slow", 60, 60 * 86400 * 365 * 3)
    flagged = {r.user_key for r in cleaning.flag_burst_users(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert flagged == {"fiftyone"}


def test_monotone_rule_is_strictly_above_ninety_percent(spark):
    def user(name, same, total):
        return [(f"i{k}", name, 1.0 if k < same else 2.0 + k % 3, k) for k in range(total)]

    rows = user("exactly90", 54, 60) + user("above", 55, 60) + user("few", 50, 50)
    df = spark.createDataFrame(rows, SCHEMA)
    shares = {r.user_key: r.top_share_pct for r in cleaning.user_dominant_share(df).collect()}
    assert shares["exactly90"] == 90.0 and shares["above"] == 91.67
    assert {r.user_key for r in cleaning.flag_monotone_users(df).collect()} == {"above"}


def test_remove_flagged_users_keeps_repeats_of_others(spark):
    rows = _burst("bursty", 51, 60) + [("x", "calm", 4.0, 1), ("x", "calm", 4.0, 1)]
    kept = cleaning.remove_suspicious_users(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.user_key, r.item_key) for r in kept] == [("calm", "x"), ("calm", "x")]


def test_holdout_except_has_set_semantics(spark):
    rows = [("a", "u", 1.0, 1), ("a", "u", 1.0, 1), ("b", "u", 1.0, 1), ("b", "u", 1.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    test = sampling.holdout_except(df, df.where("item_key = 'a'")).collect()
    assert [(r.item_key, r.user_key) for r in test] == [("b", "u")]


def test_keyed_split_ignores_partitioning(spark):
    rows = [(f"i{k % 37}", f"u{k % 101}", float(k % 5 + 1), k) for k in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = sampling.keyed_split(df.repartition(3), ["user_key", "item_key"], 0.8, 10)
    b = sampling.keyed_split(df.repartition(11, "ts"), ["user_key", "item_key"], 0.8, 10)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sides = {}
    for r in a.collect():
        sides.setdefault((r.user_key, r.item_key), set()).add(r.side)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for r in a.collect() if r.side == "train") / len(rows)
    assert 0.7 < share < 0.9


def test_rule_stats_match_direct_aggregates(spark):
    rows = _burst("b", 60, 3600) + _burst("slow", 70, 86400 * 900) + [("x", "one", 3.0, 1_700_000_000)]
    df = spark.createDataFrame(rows, SCHEMA)
    stats = {r.user_key: r for r in cleaning.user_rule_stats(df).collect()}
    direct = {r.user_key: r for r in cleaning.user_time_dispersion(df).collect()}
    shares = {r.user_key: r for r in cleaning.user_dominant_share(df).collect()}
    for u, r in stats.items():
        assert r.n_ratings == direct[u].n_ratings
        assert abs(r.ts_stddev - direct[u].ts_stddev) <= 1e-9 * max(1.0, direct[u].ts_stddev)
        assert r.top_share_pct == shares[u].top_share_pct


def test_first_entities_are_reproducible(spark):
    df = spark.createDataFrame([(k % 13,) for k in range(200)] + [(None,)], "u int").repartition(5)
    assert [r.u for r in sampling.first_entities(df, "u", 4).collect()] == [0, 1, 2, 3]
