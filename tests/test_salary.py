"""Salary text rules: which texts qualify and what they parse to."""

import pytest

from wagelens.functions.salary import mentions_salary, parse_salary

NBSP, NNBSP = "\u00a0", "\u202f"

CASES = [
    ("35 000 Kč", True, 35000),
    (f"35{NBSP}000{NBSP}KČ", True, 35000),
    ("35 000 – 45 000 Kč", True, 35000),
    ("15000 czk", True, 15000),
    ("200 000 Kč", True, 200000),
    ("14 999 Kč", True, None),
    ("200 001 Kč", True, None),
    ("35.000 Kč", True, None),
    ("35 000,- Kč", False, 35000),
    ("2 směny, 40 000 Kč", True, None),
    ("5. patro, 40 000 Kč", True, 40000),
    ("30 000 40 000 Kč", True, None),
    (f"35{NNBSP}000 Kč", True, None),
    ("35 000\nKč", True, 35000),
    ("dohodou", False, None),
    ("99999999999999999999999 Kč", True, None),
    ("45 000 Kč ", True, 45000),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, text string")
    rows = df.select("i", mentions_salary("text").alias("q"), parse_salary("text").alias("s")).collect()
    return {r["i"]: (r["q"], r["s"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_salary_text(parsed, i):
    text, qualifies, salary = CASES[i]
    assert parsed[i] == (qualifies, salary), text


def test_parse_is_an_expression(spark):
    df = spark.createDataFrame([("35 000 Kč",)], "text string")
    plan = df.select(parse_salary("text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
