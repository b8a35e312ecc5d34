"""Tests for monthly summaries, prompts and LLM jobs. All model replies are synthetic."""

import json

import pytest

from ledgerspark import schemas
from ledgerspark.operators import prompts, replies
from ledgerspark.plans import reports as jobs
from ledgerspark.queries import reports, reports_sql, search_sql
from ledgerspark.sources.store import Store
from ledgerspark.sources.tables import Tables
from tests.support import make_df, run_sql, values, write_tables

ENTRY = dict(
    category="Food",
    monthly_spend=-1,
    budget="2.5",
    overspend_percent=1e-9,
    rolling_mean=0,
    rolling_std=0,
)
SUMMARY = {
    "month": "July",
    "total_spend": "-1.5",
    "categories": [ENTRY | {"anomalies": ["x"]}],
    "recommendations": "",
}

RECORDS = [
    {
        "date": "2025-07-01",
        "merchant_clean": "PIZZA",
        "amount": -100.0,
        "category": "Food",
    },
    {"date": "NaT", "merchant_clean": None, "amount": -50.0, "category": "Food"},
    {
        "date": "2025-07-03",
        "merchant_clean": "PAYMENT",
        "amount": 20.0,
        "category": "Bills",
    },
]


def read_written_documents(spark, path: str) -> dict[tuple, dict]:
    parsed_rows = [
        (json.loads(row.value), row.month_key)
        for row in spark.read.text(path).collect()
    ]
    return {
        (document["account_id"], month_key): document
        for document, month_key in parsed_rows
    }


def saved_summaries(spark, folder: str) -> dict[tuple, dict]:
    lines = spark.read.text(
        Store(spark, folder).folders(jobs.MODEL_SUMMARIES)
    ).collect()
    documents = [json.loads(line.value) for line in lines]
    documents_by_key = {
        (document["account_id"], document["month_key"]): document
        for document in documents
    }
    assert len(documents_by_key) == len(documents)
    return documents_by_key


def test_month_summaries_contain_nested_category_summaries(spark, odd_dir, folder):
    expected = {}
    for row in run_sql(
        f"FROM ({reports_sql.CATEGORY_SUMMARY}) ORDER BY category", odd_dir
    ).to_pylist():
        row["anomalies"] = row["anomalies"].split(",") if row["anomalies"] else []
        expected.setdefault((row.pop("account_id"), row.pop("month_key")), []).append(
            row
        )
    jobs.summarize_months(Tables(spark, odd_dir), folder)
    actual = read_written_documents(spark, f"{folder}/month_summaries")
    assert {key: document["categories"] for key, document in actual.items()} == expected

    expected_totals = run_sql(
        """SELECT account_id, strftime(txn_date, '%B %Y'), sum(least(amount, 0))::DOUBLE
        FROM ledger_entries WHERE txn_date IS NOT NULL GROUP BY ALL""",
        odd_dir,
    )
    report = reports.month_summary_report(spark, odd_dir).collect()
    actual_totals = {
        (row.account_id, row.month_label, row.total_spend) for row in report
    }
    assert actual_totals == set(zip(*expected_totals.to_pydict().values()))
    for row in report:
        entries = expected[row.account_id, row.month_key]
        over_budget = {
            e["category"]: e["overspend_percent"]
            for e in entries
            if "budget_anomaly" in e["anomalies"]
        }
        worst_category = max(over_budget, key=over_budget.get, default=None)
        assert (row.category_count, row.over_budget) == (
            len(entries),
            "|".join(over_budget),
        )
        assert (row.worst_category, row.worst_overspend_percent) == (
            worst_category,
            over_budget.get(worst_category),
        )
        assert row.recommendations and all(
            category in row.recommendations for category in over_budget
        )


def test_prompts_contain_exactly_the_retrieved_texts(spark, odd_dir):
    expected = run_sql(
        f"""SELECT request_id, list(doc_id ORDER BY hit_rank) AS ids, list(doc_text ORDER BY hit_rank) AS texts
        FROM ({search_sql.RETRIEVE_TOP_TRANSACTIONS}) JOIN doc_vectors USING (doc_id)
        WHERE doc_text IS NOT NULL GROUP BY request_id""",
        odd_dir,
    )
    hits = {
        row["request_id"]: (row["ids"], row["texts"]) for row in expected.to_pylist()
    }
    rows = reports.month_report_prompts(spark, odd_dir).collect()
    assert len(hits) < len(rows) == Tables(spark, odd_dir).requests().count()
    for row in rows:
        ids, texts = hits.get(row.request_id, ([], []))
        assert (row.doc_count, row.doc_ids, json.loads(row.data_json)) == (
            len(ids),
            ",".join(map(str, ids)),
            texts,
        )
        assert row.prompt == prompts.SUMMARY_TEMPLATE.replace(
            prompts.PLACEHOLDER, row.data_json
        )
    assert all(
        field in prompts.SUMMARY_TEMPLATE
        for field in schemas.SUMMARY_COLUMNS + schemas.SUMMARY_ENTRY_FIELDS
    )


def test_render_template_rejects_missing_placeholder():
    with pytest.raises(ValueError, match="data_json"):
        prompts.render_template("Summarise the month.")


def test_reply_validation(spark):
    def with_entry(**changes) -> str:
        return json.dumps(
            SUMMARY | {"categories": [SUMMARY["categories"][0] | changes]}
        )

    reply = json.dumps(SUMMARY)
    cases = {
        reply: "valid",
        f"\u00a0{reply}\n": "valid",
        f"Here:```json{reply}```bye": "valid",
        json.dumps(SUMMARY | {"categories": [], "extra": None}): "valid",
        **{
            reply.replace('"-1.5"', number): "valid"
            for number in ("0.00000001", "100.0", "-0.0", "1" + "0" * 45)
        },
        reply.replace('{"month"', '{"month": 7, "month"'): "valid",
        "[" * 5000: "not_json",
        f"{reply} Anything else?": "not_json",
        f"```json{reply}": "not_json",
        reply.replace('"', "'"): "not_json",
        "": "not_json",
        None: "not_json",
        reply.replace('"month"', '"Month"'): "bad_schema",
        json.dumps(SUMMARY | {"month": 7}): "bad_schema",
        json.dumps(SUMMARY | {"total_spend": "1e3"}): "bad_schema",
        json.dumps(SUMMARY | {"total_spend": True}): "bad_schema",
        json.dumps(SUMMARY | {"categories": SUMMARY["categories"][0]}): "bad_schema",
        json.dumps(SUMMARY | {"categories": [*SUMMARY["categories"], 3]}): "bad_schema",
        json.dumps(
            SUMMARY | {"categories": [*SUMMARY["categories"], None]}
        ): "bad_schema",
        json.dumps(SUMMARY | {"categories": [SUMMARY["categories"]]}): "bad_schema",
        with_entry(anomalies="none"): "bad_schema",
        with_entry(anomalies=[1]): "bad_schema",
        with_entry(anomalies=[None]): "bad_schema",
        with_entry(budget=None): "bad_schema",
    }
    validated = replies.validate_replies(
        make_df(spark, "reply_text string", [(reply_text,) for reply_text in cases])
    )
    assert dict(values(validated, "reply_text", "status")) == cases


def test_load_replies_casts_latest_valid_reply_and_quarantines_invalid(
    spark, tmp_path, folder
):
    rows = [
        (1, 7, "2025-07", json.dumps(SUMMARY)),
        (2, 7, "2025-07", json.dumps(SUMMARY)),
        (3, 7, "2025-07", "Sorry."),
    ]
    jobs.load_replies(write_tables(spark, tmp_path, summary_replies=rows), folder)
    summary = saved_summaries(spark, folder)[7, "2025-07"]
    assert (
        summary["reply_id"],
        summary["total_spend"],
        summary["categories"][0]["budget"],
    ) == (2, -1.5, 2.5)
    assert values(
        Store(spark, folder).read(jobs.REJECTED_REPLIES), "reply_text", "status"
    ) == [("Sorry.", "not_json")]


def test_load_replies_upserts_latest_summary_per_account_and_month(
    spark, tmp_path, folder
):
    valid_reply = json.dumps(SUMMARY)
    refusal_row = (9, 7, "2025-07", "Sorry.")
    for rows in (
        [(5, 7, "2025-07", valid_reply), (6, 8, "2025-07", valid_reply), refusal_row],
        [(1, 8, "2025-08", valid_reply), (2, 8, "../x", valid_reply)],
        [(3, 8, "2025-07", valid_reply), (4, 8, "2025-08", valid_reply), refusal_row],
    ):
        jobs.load_replies(write_tables(spark, tmp_path, summary_replies=rows), folder)
    saved_reply_ids = {
        key: summary["reply_id"]
        for key, summary in saved_summaries(spark, folder).items()
    }
    assert saved_reply_ids == {
        (7, "2025-07"): 5,
        (8, "2025-07"): 6,
        (8, "2025-08"): 4,
        (8, "../x"): 2,
    }
    assert values(Store(spark, folder).read(jobs.REJECTED_REPLIES), "reply_id") == [9]


@pytest.fixture
def asked(spark, tmp_path) -> Tables:
    july = [1.0] + [0.0] * 63
    august = [0.0] * 63 + [1.0]
    return write_tables(
        spark,
        tmp_path,
        month_files=[
            (1, 7, "2025-07.json", json.dumps(RECORDS)),
            (2, 8, "2025-07.json", json.dumps(RECORDS[2:])),
        ],
        doc_vectors=[
            (1, 7, "month", "2025-07", str(RECORDS), july),
            (2, 7, "month", "2025-08", json.dumps(RECORDS[:1]), august),
            (3, 8, "month", "2025-07", None, july),
        ],
        search_requests=[
            (1, 7, "2025-07", "food", july),
            (2, 7, "2025-08", "food", august),
            (3, 8, None, None, july),
        ],
    )


def test_prompt_totals_include_all_records_in_month(spark, tmp_path, folder):
    records = [
        *RECORDS,
        *[{"amount": -1.0, "category": "Food"}] * 30,
        {"amount": -90.0},
        {"category": "Food"},
    ]
    files = [(1, 7, "2025-07.json", json.dumps(records))]
    requests = [(1, 7, None, "food", None)]
    tables = write_tables(spark, tmp_path, month_files=files, search_requests=requests)
    result = jobs.summarize_with_model(
        tables, folder, model=lambda batch: batch
    ).first()
    assert (result.month_key, result.doc_count) == ("2025-07", 20)
    assert json.loads(result.reply_text.splitlines()[-1]) == {
        "records": 35,
        "net_amount": -250,
        "expenses": -270,
        "categories": [
            {"category": None, "records": 1, "net_amount": -90, "expenses": -90},
            {"category": "Bills", "records": 1, "net_amount": 20, "expenses": 0},
            {"category": "Food", "records": 33, "net_amount": -180, "expenses": -180},
        ],
    }


def test_summarizes_requests_with_custom_model(asked, folder):
    reply = json.dumps(SUMMARY)
    results = jobs.summarize_with_model(
        asked,
        folder,
        model=lambda batch: [reply if "PIZZA" in prompt else "No." for prompt in batch],
        encoder=lambda batch: [[len(text)] for text in batch],
    )
    expected = [(1, "valid", True), (2, "no_documents", False), (3, "not_json", False)]
    assert values(results, "request_id", "status", "is_saved") == expected


def test_overview_prompt_lists_model_analyses_in_month_order(asked, folder):
    def stub_model(batch: list[str]) -> list[str]:
        return [
            p.splitlines()[-1] if p.startswith("These") else f"{p.count('amount')} rows"
            for p in batch
        ]

    assert values(
        jobs.narrate_months(asked, folder, stub_model),
        "request_id",
        "analysis",
        "overview",
    ) == [
        (1, "3 rows", '["3 rows","1 rows"]'),
        (2, "1 rows", '["3 rows","1 rows"]'),
        (3, "0 rows", '["0 rows"]'),
    ]


def test_narrate_months_covers_all_requests_with_nearest_month(spark, odd_dir, folder):
    expected = run_sql(
        f"SELECT request_id, doc_id FROM ({search_sql.NEAREST_MONTH}) ORDER BY ALL",
        odd_dir,
    )
    narratives = jobs.narrate_months(
        Tables(spark, odd_dir), folder, lambda batch: ["Fine."] * len(batch)
    )
    assert values(narratives, "request_id", "doc_id") == list(
        zip(*expected.to_pydict().values())
    )
