"""Quality rules as data, and the gate."""

import pytest

from comptoir.operators.quality import QualityGateError, Rule, enforce_gate, failed_rules, quality_report


def test_rules_count_violations(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", -1.0), (None, None), (None, 0.0), ("", 2.0)], "k string, v double"
    )
    rules = [Rule("not_null", "k"), Rule("positive", "v"), Rule("unique", "k"), Rule("min_rows", None, 6)]
    got = {(r.rule, r.column_name): (r.observed, r.passed) for r in quality_report(df, "t", rules).collect()}
    assert got[("not_null", "k")] == (2, False)
    assert got[("positive", "v")] == (2, False)  # NULL passes, 0 and -1 fail
    assert got[("unique", "k")] == (2, False)  # 5 rows, 3 distinct values with NULL as one
    assert got[("min_rows", None)] == (5, False)


def test_empty_input_fails_only_min_rows(spark):
    df = spark.createDataFrame([], "k string, v double")
    rules = [Rule("not_null", "k"), Rule("positive", "v"), Rule("unique", "k"), Rule("min_rows", None, 1)]
    got = {(r.rule, r.column_name): (r.observed, r.passed) for r in quality_report(df, "t", rules).collect()}
    assert got == {("not_null", "k"): (0, True), ("positive", "v"): (0, True), ("unique", "k"): (0, True),
                   ("min_rows", None): (0, False)}


def test_gate_names_every_failure(spark):
    df = spark.createDataFrame([(None, -1.0)], "k string, v double")
    report = quality_report(df, "t", [Rule("not_null", "k"), Rule("positive", "v"), Rule("min_rows", None, 1)])
    with pytest.raises(QualityGateError) as err:
        enforce_gate(failed_rules(report))
    assert "not_null(k)" in str(err.value) and "positive(v)" in str(err.value)
    assert "min_rows" not in str(err.value)


def test_single_rule_checks(spark):
    from comptoir.operators import check_no_duplicates, check_not_null, check_positive, check_row_count

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, -1.0)], "k string, v double")
    assert check_not_null(df, "k", "t").first().observed == 1
    assert check_positive(df, "v", "t").first().observed == 1
    assert check_no_duplicates(df, "k", "t").first().observed == 1
    assert check_row_count(df, 3, "t").first().passed
    with pytest.raises(QualityGateError):
        check_row_count(df, 4, "t", raise_on_failure=True)
