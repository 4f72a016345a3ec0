"""Joining all candidates of a key as one array."""

from revcycle.functions.joins import join_candidates

LINES = "claim string, member string, payer string"


def test_candidates_come_greatest_first_and_null_keys_match_nothing(spark):
    lines = spark.createDataFrame(
        [("a", "m1", "p"), ("a", "m1", "p"), ("b", None, "p"), ("c", "m2", None), ("d", "m9", "p")], LINES)
    plans = spark.createDataFrame(
        [("m1", "p", 1), ("m1", "p", 3), ("m1", "p", None), (None, "p", 7), ("m2", None, 8)],
        "member string, payer string, rank int")
    out = join_candidates(lines, plans, ["member", "payer"], ["rank"], "plans", ["claim"])
    assert out.columns == ["claim", "member", "payer", "plans"]
    got = sorted((r.claim, r.plans and [p.rank for p in r.plans]) for r in out.collect())
    assert got == [("a", [3, 1, None]), ("a", [3, 1, None]), ("b", None), ("c", None), ("d", None)]


def test_no_candidates_keep_every_row(spark):
    lines = spark.createDataFrame([("a", "m1", "p")], LINES)
    none = spark.createDataFrame([], "member string, payer string, rank int")
    assert join_candidates(lines, none, ["member", "payer"], ["rank"], "plans", ["claim"]).collect()[0].plans is None
