"""Skew handling tests: splitting hot keys changes how work is distributed without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerspark import session
from ledgerspark.operators import categories
from ledgerspark.operators.merge import union_in_arrival_order
from ledgerspark.operators.pages import (
    WindowLags,
    Pages,
    WindowSum,
    add_row_number,
    apply_paged_windows,
    plan_pages,
)
from ledgerspark.operators.skew import fits_broadcast, lookup_join
from ledgerspark.queries import ledger, ledger_sql
from ledgerspark.schemas import CATEGORY_RULES
from tests.support import assert_matches_sql, make_df, values


@pytest.fixture
def rows(spark):
    """Build skewed data: key 0 has a third of the rows, all on one day. Rare `kind` values are absent from many pages."""
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 100 + 1) as key",
        "if(id % 3 = 0, 0, pmod(hash(id), 5)) as day",
        "if(id % 97 = 0, 'rare', if(pmod(hash(id, 1), 3) = 0, 'a', 'b')) as kind",
        "bigint(pmod(hash(id, 2), 200) - 100) as value",
    )


def assert_matches_native_windows(df, pages):
    value_col = F.col("value")
    sums = [
        WindowSum("so_far", value_col, ("kind",), running=True),
        WindowSum("of_kind", value_col, ("kind",)),
        WindowSum("size", F.lit(1)),
    ]
    lags = WindowLags("value", 3, ("kind",))
    ordered_window = Window.partitionBy("key", "kind").orderBy("day", "id")
    expected_df = df.select(
        "*",
        F.sum("value").over(ordered_window).alias("so_far"),
        F.sum("value").over(Window.partitionBy("key", "kind")).alias("of_kind"),
        F.count("*").over(Window.partitionBy("key")).alias("size"),
        *(
            F.lag("value", offset).over(ordered_window).alias(name)
            for offset, name in enumerate(lags.names, start=1)
        ),
    )
    assert values(
        apply_paged_windows(df, pages, sums, lags), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


def test_only_hot_key_is_split_into_balanced_pages(rows, as_if_large):
    pages = plan_pages(rows, ["key"], ["day", "id"])
    page_sizes = values(
        pages.assign(rows, "inner").groupBy("key", "_page").count(), "key", "count"
    )
    assert {key for key, _ in page_sizes} == {0}
    assert len(page_sizes) > 15 and max(size for _, size in page_sizes) < 100
    assert_matches_native_windows(rows, pages)


def test_window_results_are_independent_of_page_boundaries(spark, rows):
    boundaries = [
        (0, [(0, row_id) for row_id in (-5, 0, 3, 4, 5, 6, 9, 1500, 2997, 9999)]),
        (5, [(2, 0)]),
    ]
    boundaries_df = make_df(
        spark, "key bigint, _cuts array<struct<day:int,id:bigint>>", boundaries
    )
    assert_matches_native_windows(
        rows, Pages(("key",), ("day", "id"), boundaries_df, most_cuts=10)
    )


def test_small_table_is_not_split(rows):
    assert plan_pages(rows, ["key"], ["id"]).cuts is None


def test_row_numbers_are_consecutive_across_pages(rows, as_if_large):
    numbered_df = add_row_number(rows, ["key"], ["id"], "number").filter("key = 0")
    assert values(numbered_df, "id", "number") == [(3 * i, i + 1) for i in range(1000)]


def test_union_in_arrival_order_handles_64_bit_ids_without_overflow(spark, as_if_large):
    incoming_df = spark.range(100).selectExpr(
        "xxhash64(id) as seq", "xxhash64(id) as row_id"
    )
    unioned_rows = values(
        union_in_arrival_order(
            spark.range(1).selectExpr(f"{2**62} as seq"), incoming_df
        ),
        "seq",
        "row_id",
    )
    assert unioned_rows == list(
        enumerate([None, *values(incoming_df, "row_id")], start=2**62)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "x"), (0, "y"), (5, "z"), (None, "null"), (-1, "unused")],
    )
    rows = rows.withColumn("key", F.nullif("key", F.lit(7)))
    expected_df = rows.join(lookup_df, "key", how)
    salted_df = lookup_join(rows, lookup_df, ["key"], how)
    assert salted_df.columns == expected_df.columns
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_salted_join_supports_map_and_variant_columns(spark, rows, as_if_large):
    tagged_df = rows.selectExpr(
        "key",
        "struct(map('id', id) as tags) as nested",
        "parse_json(string(id)) as parsed",
    )
    salted_df = lookup_join(
        tagged_df, make_df(spark, "key bigint", [(0,)]), ["key"], "left_semi"
    )
    actual_df = salted_df.selectExpr(
        "nested.tags['id'] as tagged", "bigint(parsed) as parsed"
    )
    assert values(actual_df, "tagged", "parsed") == [
        (row_id, row_id) for row_id in range(0, 3000, 3)
    ]


def test_broadcast_size_check_includes_string_length(spark, configure):
    configure({session.MAX_BROADCAST_BYTES: 1000})
    assert fits_broadcast(make_df(spark, "name string", [("short",), (None,)]))
    assert not fits_broadcast(make_df(spark, "name string", [("long" * 300,)]))


def test_join_fallback_for_long_rule_lists_matches_sql(spark, odd_dir, configure):
    configure({session.MAX_INLINE_RULES: 2})
    assert_matches_sql(
        ledger.ledger_recategorize(spark, odd_dir),
        ledger_sql.LEDGER_RECATEGORIZE,
        odd_dir,
    )
    assert_matches_sql(
        ledger.category_rule_hits(spark, odd_dir),
        ledger_sql.CATEGORY_RULE_HITS,
        odd_dir,
    )


@pytest.mark.parametrize("inline_rules", [0, 10])
def test_empty_keyword_matches_every_merchant(spark, configure, inline_rules):
    configure({session.MAX_INLINE_RULES: inline_rules})
    rules_df = make_df(spark, CATEGORY_RULES, [(1, "AW", "Food"), (2, "", "Rest")])
    merchants_df = make_df(
        spark, "merchant_clean string", [("lawn depot",), ("",), (None,), ("A",)]
    )
    assert values(categories.assign_category(merchants_df, rules_df), "category") == [
        "Food",
        "Rest",
        "Rest",
        "Rest",
    ]
