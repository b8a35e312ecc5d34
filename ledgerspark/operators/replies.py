"""Validate LLM-generated month summaries: schema checks, arithmetic checks and ledger reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import strict_json
from ledgerspark.functions.money import overspend_percent, sum_amounts
from ledgerspark.operators.common import with_columns_evaluated_once, with_month_key
from ledgerspark.operators.merge import keep_last
from ledgerspark.operators.skew import lookup_join
from ledgerspark.schemas import SUMMARY_COLUMNS, SUMMARY_ENTRY_FIELDS

# Absolute tolerance for stated percentages, allowing for rounding to two decimal places.
PERCENT_TOLERANCE = 0.006

# Summary values are first parsed as variants so that each value's JSON type can be validated.
_UNTYPED_ENTRY = ", ".join(f"{name} variant" for name in SUMMARY_ENTRY_FIELDS)
_UNTYPED_SUMMARY = f"month variant, total_spend variant, categories array<struct<{_UNTYPED_ENTRY}>>, recommendations variant"


def is_complete_summary() -> Column:
    """Return whether a ``schemas.MONTH_SUMMARY`` row has no nulls, including in nested fields. The result is never null."""

    def is_complete_entry(entry: Column) -> Column:
        not_null_checks = (entry[name].isNotNull() for name in SUMMARY_ENTRY_FIELDS)
        return reduce(and_, not_null_checks) & F.forall(entry.anomalies, F.isnotnull)

    return reduce(and_, map(F.isnotnull, SUMMARY_COLUMNS)) & F.forall(
        "categories", is_complete_entry
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add a validation ``status`` for each ``reply_text`` and, for ``valid`` replies, the typed summary columns.

    The summary is parsed from the first fenced code block, falling back to the whole reply. It is ``not_json`` unless
    it is one JSON object, and ``bad_schema`` if a field is missing, null or of the wrong type. Numbers may be quoted.
    """
    parts = F.split("reply_text", "```", 3)
    code_block = F.when(
        F.array_size(parts) == 3, F.regexp_replace(F.get(parts, 1), r"\Ajson", "")
    )
    payload = F.regexp_extract(
        F.coalesce(code_block, "reply_text"), r"(?sU)\S(?:.*\S)?", 0
    )
    untyped = with_columns_evaluated_once(
        replies.withColumn("_payload", payload),
        _is_object=strict_json.is_object(F.col("_payload")),
        _untyped=strict_json.parse(F.col("_payload"), _UNTYPED_SUMMARY),
    )
    typed = with_columns_evaluated_once(
        untyped,
        month=strict_json.as_string(F.col("_untyped.month")),
        total_spend=strict_json.as_number(F.col("_untyped.total_spend")),
        categories=F.transform("_untyped.categories", _cast_entry),
        recommendations=strict_json.as_string(F.col("_untyped.recommendations")),
    )
    status = (
        F.when(~F.col("_is_object"), "not_json")
        .when(is_complete_summary(), "valid")
        .otherwise("bad_schema")
    )
    summary_cols = (
        F.when(F.col("status") == "valid", F.col(name)).alias(name)
        for name in SUMMARY_COLUMNS
    )
    return typed.withColumn("status", status).select(
        *replies.columns, "status", *summary_cols
    )


def get_latest_valid_summaries(validated: DataFrame) -> DataFrame:
    """Return the valid summary with the highest ``reply_id`` for each account and month."""
    valid = validated.filter("status = 'valid'").select(
        "reply_id", "account_id", "month_key", *SUMMARY_COLUMNS
    )
    return keep_last(valid, [F.col("account_id"), F.col("month_key")], ["reply_id"])


def merge_summaries(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert summaries by account and month, keeping the highest ``reply_id`` and preferring ``loaded`` on ties."""
    combined = stored.withColumn("_is_loaded", F.lit(False)).unionByName(
        loaded.withColumn("_is_loaded", F.lit(True))
    )
    return keep_last(
        combined, [F.col("account_id"), F.col("month_key")], ["reply_id", "_is_loaded"]
    ).drop("_is_loaded")


def audit_entries(validated: DataFrame, budgets: DataFrame) -> DataFrame:
    """Check each category entry of the valid replies.

    The overspend percentage must follow from the stated spend and budget, and the budget must match ``budgets``.
    """
    entries = validated.select(
        "reply_id", "account_id", F.posexplode("categories").alias("place", "entry")
    ).select(
        "reply_id",
        (F.col("place") + 1).alias("entry_no"),
        "account_id",
        "entry.category",
        F.col("entry.monthly_spend").alias("stated_spend"),
        F.col("entry.budget").alias("stated_budget"),
        F.col("entry.overspend_percent").alias("stated_percent"),
        overspend_percent(F.col("entry.monthly_spend"), F.col("entry.budget")).alias(
            "expected_percent"
        ),
    )
    return lookup_join(entries, budgets, ["category"], "left").select(
        *entries.columns,
        (
            F.abs(F.col("stated_percent") - F.col("expected_percent"))
            < PERCENT_TOLERANCE
        ).alias("percent_ok"),
        F.col("budget")
        .cast("double")
        .eqNullSafe(F.col("stated_budget"))
        .alias("budget_ok"),
    )


def reconcile_with_ledger(summaries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile summaries, one per account and month, against the ledger's per-category totals.

    The ``finding`` is ``omitted`` for a category found only in the ledger, ``invented`` for one found only in the
    summary, ``differs`` if the amounts do not match to the cent, and ``agrees`` otherwise. Entries with the same
    category are summed. ``summaries`` is read more than once.
    """
    key_cols = ["account_id", "month_key"]
    matched = lookup_join(
        with_month_key(ledger),
        summaries.select(*key_cols, "reply_id"),
        key_cols,
        "inner",
    )
    ledger_side = matched.select("reply_id", *key_cols, "category", "amount")
    summary_side = summaries.select("reply_id", *key_cols, F.inline("categories"))
    by_category = ledger_side.unionByName(
        summary_side, allowMissingColumns=True
    ).groupBy("reply_id", *key_cols, "category")
    category_totals = by_category.agg(
        F.sum("monthly_spend").alias("stated_spend"),
        sum_amounts(F.col("amount")).alias("ledger_spend"),
    )
    stated_spend = F.col("stated_spend")
    ledger_spend = F.col("ledger_spend")
    finding = (
        F.when(stated_spend.isNull(), "omitted")
        .when(ledger_spend.isNull(), "invented")
        .when(F.abs(stated_spend - ledger_spend) >= 0.005, "differs")
        .otherwise("agrees")
    )
    return category_totals.withColumn("finding", finding)


def _cast_entry(entry: Column) -> Column:
    converters = {
        "category": strict_json.as_string,
        "anomalies": strict_json.as_strings,
    }
    return F.struct(
        *(
            converters.get(name, strict_json.as_number)(entry[name]).alias(name)
            for name in SUMMARY_ENTRY_FIELDS
        )
    )
