"""Keyword-based merchant categorization, and reports for maintaining the rules.

A rule matches when its keyword is a substring of the upper-cased merchant name, even inside a word.
If several rules match, the one with the lowest priority number takes precedence.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerspark.defaults import UNCATEGORIZED
from ledgerspark.functions.money import to_cents, sum_amounts
from ledgerspark.functions.text import clean_merchant, null_to_empty
from ledgerspark.operators.common import with_columns_evaluated_once, top_n_per_group
from ledgerspark.operators.skew import lookup_join
from ledgerspark.session import MAX_INLINE_RULES, get_setting
from ledgerspark.sources.workspace import materialize


def classify_transactions(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace the raw ``merchant`` column with ``merchant_clean`` and add ``category``."""
    cleaned = transactions.withColumn("merchant", clean_merchant(F.col("merchant")))
    return assign_category(
        cleaned.withColumnRenamed("merchant", "merchant_clean"), rules
    )


def assign_category(
    df: DataFrame, rules: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Add a category by matching the rules against ``merchant_clean``. Small rule sets need no shuffle."""
    with_name = with_columns_evaluated_once(df, _name=_normalized_merchant_name())
    inline_rules = _collect_rules_if_small(rules)
    if inline_rules is None:
        matches = _join_keywords(with_name.select("_name").distinct(), rules)
        best_matches = matches.groupBy("_name").agg(
            F.min_by("category", "priority").alias("_winner")
        )
        with_name = lookup_join(
            with_name, materialize(best_matches, "categories"), ["_name"], "left"
        )
        candidates = [F.col("_winner")]
    else:
        name = F.col("_name")
        candidates = [
            F.when(name.contains(rule.keyword), rule.category) for rule in inline_rules
        ]
    return with_name.withColumn(
        output_col, F.coalesce(*candidates, F.lit(UNCATEGORIZED))
    ).drop("_name", "_winner")


def count_rule_matches(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows where each rule matches, is applied, and is shadowed by a higher-precedence rule."""
    name_counts = ledger.groupBy(_normalized_merchant_name().alias("_name")).agg(
        F.count("*").alias("rows")
    )
    inline_rules = _collect_rules_if_small(rules)
    if inline_rules is None:
        priorities = F.sort_array(F.collect_set("priority")).alias("matching")
        matched = (
            _join_keywords(name_counts, rules).groupBy("_name", "rows").agg(priorities)
        )
    else:
        name = F.col("_name")
        rule_matches = F.array(
            *(
                F.when(name.contains(rule.keyword), rule.priority)
                for rule in inline_rules
            )
        )
        matched = with_columns_evaluated_once(
            name_counts, matching=F.array_compact(rule_matches.cast("array<bigint>"))
        )
    match_counts = (
        matched.select("rows", F.posexplode("matching").alias("place", "priority"))
        .groupBy("priority")
        .agg(
            F.sum("rows").alias("matched_rows"),
            F.expr("sum(if(place = 0, rows, 0))").alias("won_rows"),
        )
    )
    rule_stats = rules.join(match_counts, "priority", "left").fillna(
        0, ["matched_rows", "won_rows"]
    )
    return rule_stats.withColumn(
        "shadowed_rows", F.col("matched_rows") - F.col("won_rows")
    )


def build_merchant_directory(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize the category, volume and raw spellings of each cleaned merchant name across all accounts.

    Grouping sets count by spelling and by account in one pass, so hot merchant keys are reduced before the shuffle.
    """
    cleaned = transactions.withColumn(
        "merchant_clean", clean_merchant(F.col("merchant"))
    )
    by_spelling = ["merchant_clean", "merchant"]
    by_account = ["merchant_clean", "account_id"]
    counts = cleaned.groupingSets(
        [by_spelling, by_account], "merchant_clean", "merchant", "account_id"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(to_cents(F.col("amount"))).alias("cents"),
        F.min("line_id").alias("first_line"),
    )
    is_account = F.col("account_id").isNotNull()
    is_spelling = F.col("merchant").isNotNull()
    directory = counts.groupBy("merchant_clean").agg(
        F.sum(F.when(is_account, F.col("rows"))).alias("txn_count"),
        F.count("account_id").alias("account_count"),
        (F.sum(F.when(is_account, F.col("cents"))) / 100).alias("net_amount"),
        F.count("merchant").alias("spelling_count"),
        F.min_by(
            "merchant", F.when(is_spelling, F.struct(-F.col("rows"), "first_line"))
        ).alias("top_spelling"),
    )
    return assign_category(directory, rules)


def get_top_uncategorized_merchants(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's most frequent uncategorized merchants, as candidates for new rules."""
    merchants = (
        ledger.filter(F.col("category") == UNCATEGORIZED)
        .withColumn("merchant_clean", F.trim(F.upper("merchant_clean")))
        .filter("merchant_clean != ''")
        .groupBy("account_id", "merchant_clean")
        .agg(
            F.count("*").alias("txn_count"),
            sum_amounts(F.col("amount")).alias("net_amount"),
        )
    )
    return top_n_per_group(
        merchants,
        ["account_id"],
        [F.desc("txn_count"), "merchant_clean"],
        top_n,
        "merchant_rank",
    )


def _normalized_merchant_name() -> Column:
    return F.upper(null_to_empty(F.col("merchant_clean")))


def _collect_rules_if_small(rules: DataFrame) -> list[Row] | None:
    """Collect the rules in priority order, or return None if there are too many to inline in one expression."""
    max_rules = get_setting(rules.sparkSession, MAX_INLINE_RULES)
    collected = rules.orderBy("priority").take(max_rules + 1)
    return collected if len(collected) <= max_rules else None


def _join_keywords(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``_name`` to every rule it matches, for rule sets of any size.

    Names are exploded into substrings of each keyword length, which are then equi-joined to the keywords.
    """
    keyword_lengths = rules.agg(F.collect_set(F.length("keyword"))).first()[0]
    substrings = "array_distinct(transform(sequence(1, length(_name) - _size + 1), i -> substr(_name, i, _size)))"
    candidates = (
        names.withColumn("_size", F.explode(F.lit(keyword_lengths)))
        .filter("_size <= length(_name)")
        .select(*names.columns, F.explode(F.expr(substrings)).alias("keyword"))
    )
    return lookup_join(candidates, rules, ["keyword"], "inner")
