"""Planted faults are counted exactly."""

from __future__ import annotations

from matchday.operators import quality as Q


def test_single_checks(spark):
    df = spark.createDataFrame([(1, "a", True), (1, "b", False), (2, None, None), (None, "c", True)],
                               "id int, s string, f boolean")
    nn = Q.check_not_null(df, "t", "s").collect()[0]
    assert (nn.failures, nn.status) == (1, "error")
    assert Q.check_not_null(df, "t", "s", where="f", severity="warn").collect()[0].status == "pass"
    assert [tuple(r) for r in Q.check_unique(df, "id").collect()] == [("1", 2)]
    assert sorted(map(tuple, Q.check_accepted_values(df, "s", ["a"]).collect())) == [("b", 1), ("c", 1)]
    parent = spark.createDataFrame([(1,)], "id int")
    assert [tuple(r) for r in Q.check_relationship(df, "id", parent, "id").collect()] == [("2", 1)]


def test_report_counts_planted_faults(spark):
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "team_id bigint, team_name string")
    fact = spark.createDataFrame([(1, 3), (7, 4), (None, 1)], "team_id bigint, points int")
    rules = [Q.Rule("dim", "team_id", "unique"), Q.Rule("dim", "team_id", "not_null", "warn"),
             Q.Rule("fact", "team_id", "relationships", to="dim", field="team_id"),
             Q.Rule("fact", "points", "accepted_values", "warn", values=(0, 1, 3))]
    got = {(r.model, r.test): (r.failures, r.status)
           for r in Q.quality_report({"dim": dim, "fact": fact}, rules).collect()}
    assert got == {("dim", "unique"): (2, "error"), ("dim", "not_null"): (1, "warn"),
                   ("fact", "relationships"): (1, "error"), ("fact", "accepted_values"): (1, "warn")}
