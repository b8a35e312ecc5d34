"""Tests for column expressions against hand-computed expected values."""

import random
import re
import time
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import dates, money, strict_json, text
from tests.support import make_df


def evaluate(spark, column_func, input_types: str, inputs) -> list:
    """Evaluate a column function on each input, which is a scalar or a tuple matching `input_types`."""
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
    )
    df = make_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [row[0] for row in df.select(column_func(*map(F.col, df.columns))).collect()]


def assert_cases(spark, column_func, input_types: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_func, input_types, cases))) == cases


def test_signed_amount(spark):
    cases = {
        ("12.50", None): Decimal("-12.50"),
        (None, " 450 "): Decimal("450.00"),
        ("10.00", "4.00"): Decimal("-6.00"),
        ("-.5", "+3."): Decimal("3.50"),
        ("1,200.00", None): Decimal(0),
        ("$5.00", "1e3"): Decimal(0),
        ("5\n", "NaN"): Decimal(0),
        (None, None): Decimal(0),
    }
    assert_cases(spark, money.signed_amount, "string string", cases)


def test_ratios_round_half_even_from_their_exact_value(spark):
    cases = {
        (1, 8): 0.12,
        (3, 8): 0.38,
        (-1, 8): -0.12,
        (201, 200): 1.0,
        (203, 200): 1.02,
        (2, 3): 0.67,
    }
    assert_cases(spark, money.rounded_ratio, "bigint bigint", cases)
    assert (
        str(evaluate(spark, money.rounded_ratio, "bigint bigint", [(-1, 1000)]))
        == "[0.0]"
    )


def test_budget_metrics_handle_zero_budget(spark):
    assert_cases(
        spark,
        money.budget_utilization,
        "bigint bigint",
        {(-250, 0): 2.5, (-12040, 12000): 1.0, (45000, 30000): 1.5},
    )
    assert_cases(
        spark,
        money.overspend_percent,
        "double double",
        {(-3, 0): 100, (0, 0): 0, (-90, 120): -25, (150, 120): 25},
    )


def test_clean_merchant(spark):
    cases = {
        "Corner Pizza #1234 Lakeside, ON": "CORNER PIZZA LAKESIDE",
        "A&W 12 Lakeside ON": "AW LAKESIDE",
        "Acme Co": "ACME",
        "Acme\u00a0Co": "ACME",
        "Acme Co\n": "ACME CO",
        "Shop ON 12345": "SHOP ON",
        "Shop ON12345": "SHOP",
        "Straße\tCafé": "STRASSECAF",
        "12345": "",
        None: "",
    }
    assert_cases(spark, text.clean_merchant, "string", cases)


def test_markup_and_whitespace_handling(spark):
    cases = {
        "<p>a<b>b</b></p><!-- <i>x</i> --><SCRIPT>if (1<2) y</script>c": "abc",
        "<style>p > a {}</style>&amp;lt; &lt;b&gt; &copy; &#39;&quot;": "&lt; <b> &copy; '\"",
        " a&nbsp;\u2003\r\nb\u0085 ": "a b",
        "1 < 2": "1 < 2",
    }
    assert_cases(
        spark,
        lambda body: text.normalize_whitespace(text.strip_markup(body)),
        "string",
        cases,
    )
    assert_cases(
        spark,
        text.is_markup,
        "string",
        {"\u00a0\n<p>": True, "see <b>": False, "": False},
    )


def test_strip_markup_matches_reference_regex_on_malformed_input(spark):
    rng = random.Random(0)
    fragments = [
        "<!--",
        "-->",
        "<script",
        "</Script >",
        "<STYLE",
        "</style>",
        "<",
        ">",
        "-",
        " ",
        "~",
        "~m",
        "t",
        "m",
    ]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    hidden_block_pattern = (
        r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    )
    cases = {
        body: re.sub("<[^>]*>", "", re.sub(hidden_block_pattern, "", body))
        for body in bodies
    }
    assert_cases(spark, text.strip_markup, "string", cases)


def test_strips_megabyte_of_unclosed_markup_within_time_limit(spark):
    bodies = [
        open_tag * (10**6 // len(open_tag))
        for open_tag in ("<!-- ", "<script ", "<style ", "<")
    ]
    start_time = time.monotonic()
    assert_cases(
        spark,
        text.strip_markup,
        "string",
        {f"<!-- x --><p>{body}": body for body in bodies},
    )
    assert time.monotonic() - start_time < 60


def test_tokens_are_ascii_only(spark):
    cases = {
        "Food, food 2025-07": ["food", "food", "2025", "07"],
        "\u212aé1": ["1"],
        None: [],
    }
    assert_cases(spark, text.tokens, "string", cases)


CSV_FIELD_STRATEGY = st.tuples(
    st.text(alphabet='a ,"#\\\t\r\né', max_size=6), st.booleans()
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(CSV_FIELD_STRATEGY, min_size=5, max_size=5), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    def format_field(field: str, always_quote: bool) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if always_quote or "," in field or '"' in field
            else field
        )

    def parse_line(line):
        return F.when(
            text.is_csv_record(line, 5),
            F.transform(text.split_csv_record(line), text.csv_value),
        )

    lines = [",".join(format_field(*field) for field in record) for record in records]
    assert evaluate(spark, parse_line, "string", lines) == [
        [field or None for field, _ in record] for record in records
    ]


def test_malformed_and_very_long_csv_lines(spark):
    cases = {
        "a,b": True,
        "a": False,
        "a,b,": False,
        'a"b,c': False,
        '"a"b,c': False,
        ' "a",c': False,
        '"a,b': False,
    }
    assert_cases(
        spark,
        lambda line: text.is_csv_record(line, 2),
        "string",
        cases | {'"' + 'x""' * 50_000 + '",b': True},
    )


def test_date_parsing(spark):
    day = date(2025, 9, 30)
    statement_cases = {
        "2025-09-30": day,
        "2025-09-30 late": day,
        "2025-09-30T1": None,
        "2025-09-31": None,
    }
    assert_cases(
        spark,
        dates.statement_day,
        "string",
        statement_cases | {"2025-9-30": None, "0000-01-01": None},
    )
    assert_cases(
        spark,
        dates.leading_day,
        "string",
        {"2025-09-30T10:00": day, "NaT": None, " 2025-09-30": None},
    )
    header_cases = {
        "Tue, 30 Sep 2025 23:30:00 -0400": day,
        "03 OCT 2025": date(2025, 10, 3),
        "31 Sep 2025": None,
        "": None,
    }
    assert_cases(spark, dates.mail_day, "string", header_cases)


def test_month_formatting_and_parsing(spark):
    month_start = date(2024, 3, 1)
    month_end = date(2024, 3, 31)
    assert_cases(spark, dates.month_key, "date", {month_end: "2024-03"})
    assert_cases(spark, dates.month_label, "date", {month_end: "March 2024"})
    assert_cases(
        spark,
        dates.parse_month,
        "string",
        {"2024-03": month_start, "March 2024": month_start, "2024-13": None},
    )


def test_billing_cycles(spark):
    cases = {
        date(2024, 1, 14): date(2023, 12, 15),
        date(2024, 1, 15): date(2024, 1, 15),
        date(2024, 3, 1): date(2024, 2, 15),
        date(2024, 12, 31): date(2024, 12, 15),
    }
    assert_cases(spark, dates.cycle_start, "date", cases)
    assert_cases(
        spark,
        lambda day: dates.cycle_start(day, 28),
        "date",
        {date(2023, 3, 27): date(2023, 2, 28)},
    )
    with pytest.raises(ValueError, match="1 to 28"):
        dates.cycle_start(F.col("day"), 31)


def test_json_must_be_one_complete_value(spark):
    array_cases = {
        ' [{"a": 1}] ': ['{"a":1}'],
        "[]": [],
        "[{}] x": None,
        "[],[]": None,
        "[] ]": None,
        "[{}": None,
    }
    assert_cases(
        spark,
        strict_json.array_elements,
        "string",
        array_cases | {"{}": None, "": None, None: None, "null": None},
    )
    object_cases = {
        "{}": True,
        '{"a":1,"a":2}': True,
        "{},{}": False,
        "{} x": False,
        "{'a':1}": False,
        '{"a":NaN}': False,
    }
    assert_cases(
        spark,
        strict_json.is_object,
        "string",
        object_cases | {'"{}"': False, "[{}]": False, "": False, None: False},
    )
