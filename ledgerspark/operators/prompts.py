"""Build prompts for a language model. A template is any text with the placeholder ``{data_json}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import lookup_join
from ledgerspark.schemas import MONEY
from ledgerspark.sources.workspace import materialize

PLACEHOLDER = "{data_json}"

SUMMARY_TEMPLATE = """\
Write an analysis of one month of card transactions. Expenses are negative.
Reply with one JSON object and nothing else. It must have these fields:
- month: string
- total_spend: number
- categories: array with one object per category, each with category (string), anomalies (array of strings) and \
the numbers monthly_spend, budget, overspend_percent, rolling_mean and rolling_std
- recommendations: string

The month's transactions:
{data_json}
"""

ANALYSIS_TEMPLATE = """\
Explain one month of card transactions to the card's owner, in plain prose. Expenses are negative.
Open with one line that gives the month and what was spent in all. Then, for each category, compare the spend with \
its budget and with its usual transaction, and name any transaction that stands out. Close with brief advice.

The month's transactions:
{data_json}
"""

OVERVIEW_TEMPLATE = """\
These are analyses of several months of one card account, oldest first. Describe how spending developed across \
them, and close with brief advice.

{data_json}
"""

_TOTALS_INSTRUCTION = """
These may be only some of the month's transactions. Take every sum from the following totals of all of them:
%s
"""


def render_template(template: str) -> Column:
    """Substitute each row's ``data_json`` for the template's placeholder."""
    if PLACEHOLDER not in template:
        raise ValueError(f"a prompt template must contain {PLACEHOLDER}")
    return F.replace(F.lit(template), F.lit(PLACEHOLDER), F.col("data_json"))


def build_request_prompts(
    requests: DataFrame, hits: DataFrame, template: str = SUMMARY_TEMPLATE
) -> DataFrame:
    """Build one ``prompt`` per request, containing its retrieved document texts as a JSON array, nearest first."""
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("hit_rank", "doc_id", "doc_text"))
    )
    hits_by_request = (
        hits.filter("doc_text is not null")
        .groupBy("request_id")
        .agg(sorted_hits.alias("documents"))
    )
    documents = F.coalesce("documents", F.array())
    prompt_inputs = requests.join(hits_by_request, "request_id", "left").select(
        "request_id",
        "account_id",
        "month_key",
        F.array_size(documents).alias("doc_count"),
        F.concat_ws(",", documents["doc_id"].cast("array<string>")).alias("doc_ids"),
        F.to_json(documents["doc_text"]).alias("data_json"),
    )
    return prompt_inputs.withColumn("prompt", render_template(template))


def with_month_totals(prompts: DataFrame, records: DataFrame) -> DataFrame:
    """Append per-category totals to each ``prompt``, computed from all records for its account and month.

    Uncategorized records form their own group, so the category totals always add up to the monthly total.
    """
    key_cols = ["account_id", "month_key"]
    amount = F.col("amount").try_cast(MONEY)
    measures = {"net_amount": amount, "expenses": F.when(amount < 0, amount)}
    category_totals = records.groupBy(*key_cols, "category").agg(
        F.count("*").alias("records"),
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in measures.items()),
    )
    sorted_categories = F.sort_array(
        F.collect_list(F.struct("category", "records", *measures))
    ).alias("categories")
    totals_struct = F.struct(
        *(F.sum(name).alias(name) for name in ("records", *measures)), sorted_categories
    )
    totals = category_totals.groupBy(key_cols).agg(
        F.to_json(totals_struct, {"ignoreNullFields": "false"}).alias("month_totals")
    )
    suffix = F.when(
        F.col("month_totals").isNotNull(),
        F.format_string(_TOTALS_INSTRUCTION, "month_totals"),
    )
    joined = lookup_join(prompts, materialize(totals, "month-totals"), key_cols, "left")
    return joined.withColumn("prompt", F.concat_ws("", "prompt", suffix))


def build_overview_prompts(
    analyses: DataFrame, template: str = OVERVIEW_TEMPLATE
) -> DataFrame:
    """Build one ``prompt`` per account, containing one ``analysis`` per analyzed month, oldest first."""
    monthly_analyses = analyses.groupBy("account_id", "month_key").agg(
        F.min_by("analysis", "doc_id").alias("analysis")
    )
    sorted_analyses = F.sort_array(F.collect_list(F.struct("month_key", "analysis")))
    prompt_inputs = monthly_analyses.groupBy("account_id").agg(
        F.to_json(sorted_analyses["analysis"]).alias("data_json")
    )
    return prompt_inputs.withColumn("prompt", render_template(template))
