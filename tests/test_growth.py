"""Scalability tests: check partition sizes, shuffles and bytes written for large tables, with unchanged results."""

import gzip
import re
from random import Random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from ledgerspark import schemas, session
from ledgerspark.operators import anomalies, merge, summaries
from ledgerspark.operators.calibration import rolling_forecasts
from ledgerspark.operators.changepoint_model import fit_changepoints
from ledgerspark.operators.rescoring import month_edges
from ledgerspark.operators.staged_model import fit_staged
from ledgerspark.plans import bootstrap, month_index, publishing, scoring
from ledgerspark.plans.state import LEDGER, MONTH_EDGES, MONTHS, SCORED, open_state
from ledgerspark.queries import reports, reports_sql
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Store, Table
from tests.support import (
    assert_matches_sql,
    entry,
    read_file_contents,
    make_df,
    values,
    write_tables,
)


@pytest.fixture
def tables(spark, tmp_path):
    """Build a ledger with duplicates, late and undated rows, a rare category, and a third of all rows in account 0."""
    rng = Random(1)

    def make_transaction(seq: int) -> tuple:
        day = (
            f"2025-{rng.randint(1, 6):02d}-{rng.randint(1, 9):02d}"
            if seq % 50
            else None
        )
        category = rng.choices(["Food", "Other", "Bills"], [12, 6, 1])[0]
        tag = (
            "new"
            if day and day.startswith("2025-05") and seq % 4 == 0
            else "historical"
        )
        account = seq % 3 and rng.randint(1, 60)
        return (
            day,
            -rng.randint(1, 40),
            category,
            rng.choice(["CAFE", " CAFE", "", None]),
            tag,
            account,
        )

    return write_tables(
        spark,
        tmp_path,
        ledger_entries=[entry(seq, *make_transaction(seq)) for seq in range(3000)],
    )


@pytest.fixture
def small_tasks(configure) -> None:
    configure(
        {
            session.MIN_TASK_ROWS: 50,
            session.MAX_TASK_ROWS: 200,
            "spark.sql.shuffle.partitions": 2,
        }
    )


@pytest.fixture
def last_shuffle(monkeypatch) -> dict[str, str]:
    """Record the last shuffle before each stored table's latest write, keyed by table name."""
    shuffle_by_table = {}
    original_save = DataFrameWriter.save

    def record_shuffle_and_save(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffle_by_table[path.split("/")[-2]] = next(
            iter(re.findall(r"\bExchange (.*)", plan)), ""
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", record_shuffle_and_save)
    return shuffle_by_table


def make_incoming_df(spark) -> DataFrame:
    rows = [entry(account, "2025-06-20", -7, account=account) for account in range(61)]
    return merge.to_ledger_rows(
        make_df(spark, schemas.LEDGER_ENTRIES, rows), "seq", "alert"
    )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert values(actual_df, *actual_df.columns) == values(
        expected_df, *actual_df.columns
    )


def read_data_file_bytes(*folders: str) -> bytes:
    """Concatenate the part files in the given folders, sorted by path within each folder."""
    files = (
        item
        for folder in folders
        for item in sorted(read_file_contents(folder).items())
    )
    return b"".join(content for path, content in files if path.name.startswith("part-"))


def get_partition_sizes(df: DataFrame) -> list[int]:
    return values(df.groupBy(F.spark_partition_id()).count(), "count")


def find_shuffles(df: DataFrame, capsys) -> list[str]:
    df.explain()
    return re.findall(r"\bExchange (.*)", capsys.readouterr().out)


@pytest.mark.parametrize("model", [fit_staged, fit_changepoints])
def test_model_fitting_spreads_series_across_partitions_with_one_shuffle(
    spark, configure, capsys, model
):
    configure({session.MAX_TASK_ROWS: 2000})
    series_df = spark.range(300 * 24).selectExpr(
        "id div 24 as key",
        "add_months(date'2020-01-01', int(id % 24)) as ds",
        "double(hash(id) % 100) as y",
    )
    forecasts_df = rolling_forecasts(
        series_df, ["key"], make_df(spark, schemas.EVENT_CALENDAR, []), model
    )
    sizes = get_partition_sizes(forecasts_df)
    assert sum(sizes) == 300 * 6 * 3 and max(sizes) < sum(sizes) / 10
    assert len(find_shuffles(forecasts_df, capsys)) == 1


def test_scoring_tasks_stay_small_with_few_shuffle_partitions(tables, small_tasks):
    scored_df = anomalies.score_by_date(tables.ledger(), tables.budgets())
    sizes = get_partition_sizes(scored_df)
    assert sum(sizes) == 2940 and max(sizes) < 600


def test_month_summaries_are_unchanged_with_small_partitions(
    request, spark, tables, monkeypatch
):
    expected_df = reports.month_summary_report(spark, tables.folder)
    request.getfixturevalue("small_tasks")
    sizes = []
    original_summaries = summaries.category_summaries
    monkeypatch.setattr(
        summaries,
        "category_summaries",
        lambda df: sizes.extend(get_partition_sizes(df)) or original_summaries(df),
    )
    assert values(
        reports.month_summary_report(spark, tables.folder), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)
    assert max(sizes) < 600


def test_hot_account_does_not_skew_category_summary_partitions(
    spark, tables, small_tasks
):
    summary_df = reports.category_summary(spark, tables.folder)
    sizes = get_partition_sizes(summary_df)
    assert sum(sizes) == assert_matches_sql(
        summary_df, reports_sql.CATEGORY_SUMMARY, tables.folder
    )
    assert max(sizes) < sum(sizes) / 4


def test_hot_account_does_not_skew_month_summary_partitions(
    request, spark, tables, monkeypatch
):
    written_dfs = []
    original_write = Outputs.write_json
    monkeypatch.setattr(
        Outputs,
        "write_json",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    reports.month_summary_report(spark, tables.folder)
    request.getfixturevalue("small_tasks")
    reports.month_summary_report(spark, tables.folder)
    expected_df, repartitioned_df = written_dfs
    assert_same_rows(repartitioned_df, expected_df)
    sizes = get_partition_sizes(repartitioned_df)
    assert max(sizes) < sum(sizes) / 4


def test_first_batch_writes_scored_history_without_extra_shuffle(
    tables, folder, small_tasks, last_shuffle
):
    store = open_state(tables, folder, LEDGER)
    incoming_df = make_incoming_df(tables.spark)
    scoring.upsert_and_rescore(store, incoming_df, tables.budgets())
    assert last_shuffle[SCORED.name].startswith("rangepartitioning(account_id")
    merged_df = merge.deduplicate_transactions(
        merge.union_in_arrival_order(
            merge.with_provenance(tables.ledger()), incoming_df
        )
    )
    assert_same_rows(
        store.read(SCORED), anomalies.score_by_arrival(merged_df, tables.budgets())
    )


def test_large_rebuild_compresses_output_without_changing_content(
    request, spark, tables, folder, configure, last_shuffle
):
    expected_df = publishing.rebuild_months(tables, folder)
    uncompressed = read_data_file_bytes(*Store(spark, folder).folders(MONTHS))
    request.getfixturevalue("small_tasks")
    configure({session.MAX_PLAIN_RECORDS: 100, session.MAX_TASK_ROWS: 100})
    assert_same_rows(publishing.rebuild_months(tables, folder), expected_df)
    compressed = read_data_file_bytes(*Store(spark, folder).folders(MONTHS))
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 5
    )
    assert re.match(r"rangepartitioning\(month_key.*_page", last_shuffle[MONTHS.name])


def test_scoring_unpublished_rows_prunes_most_history(tables, monkeypatch):
    ledger_df = tables.ledger().filter("account_id < 5")
    budgets_df = tables.budgets()
    row_counts = []
    original_score = anomalies.score_by_date
    expected_df = original_score(ledger_df, budgets_df).filter(merge.is_new())
    monkeypatch.setattr(
        anomalies,
        "score_by_date",
        lambda *args: row_counts.append(args[0].count()) or original_score(*args),
    )
    assert_same_rows(anomalies.score_unpublished(ledger_df, budgets_df), expected_df)
    assert 0 < expected_df.count() < sum(row_counts) < ledger_df.count() / 4


def test_large_export_compresses_files_without_changing_records(
    tables, folder, configure
):
    expected_df = publishing.export_records(tables, f"{folder}/plain")
    configure({session.MAX_PLAIN_RECORDS: 100})
    assert_same_rows(publishing.export_records(tables, f"{folder}/large"), expected_df)
    assert (
        len(read_data_file_bytes(f"{folder}/large"))
        < len(read_data_file_bytes(f"{folder}/plain")) / 5
    )


def test_large_upsert_output_stays_compressed_after_small_upsert(
    request, spark, tables, folder, configure
):
    def publish_batches(store: Store) -> list[bytes]:
        snapshots = []
        for batch_df in (
            tables.ledger().filter("txn_date is not null"),
            make_incoming_df(spark).filter("account_id = 7"),
        ):
            publishing.upsert_months(store, tables, batch_df)
            snapshots.append(read_data_file_bytes(*store.folders(MONTHS)))
        return snapshots

    uncompressed = publish_batches(Store(spark, f"{folder}/plain"))
    request.getfixturevalue("small_tasks")
    configure({session.MAX_PLAIN_RECORDS: 100})
    assert (
        list(map(gzip.decompress, publish_batches(Store(spark, f"{folder}/large"))))
        == uncompressed
    )


def test_stored_tables_are_smaller_than_with_the_default_codec(spark, tables, folder):
    stored_df = Store(spark, f"{folder}/state").replace(
        Table("ledger", schemas.LEDGER_ENTRIES), tables.ledger()
    )
    tables.ledger().write.parquet(f"{folder}/default")
    assert_same_rows(stored_df, tables.ledger())
    assert len(read_data_file_bytes(f"{folder}/state")) < 0.8 * len(
        read_data_file_bytes(f"{folder}/default")
    )


def test_bootstrap_writes_numbered_rows_without_extra_shuffle(
    tables, tmp_path, small_tasks, last_shuffle, monkeypatch
):
    # Synthetic statement export lines.
    days = [f"2025-{i % 6 + 1:02d}-{i % 7 + 1:02d}" for i in range(600)]
    lines = [
        (i, 1, "export.csv", False, i + 1, f"{day},Cafe,{i}.50,,0000")
        for i, day in enumerate(days)
    ]
    monkeypatch.setattr(bootstrap, "run_daily", lambda *args, **kwargs: None)
    bootstrap.bootstrap(
        write_tables(tables.spark, tmp_path, statement_lines=lines), f"{tmp_path}/state"
    )
    ledger_df = Store(tables.spark, f"{tmp_path}/state").read(LEDGER)
    assert values(ledger_df, "seq", "row_id") == list(
        enumerate(sorted(range(600), key=days.__getitem__), start=1)
    )
    assert last_shuffle[LEDGER.name].startswith("rangepartitioning")


def test_full_rescore_writes_ledger_and_scores_without_extra_shuffle(
    tables, folder, small_tasks, last_shuffle
):
    store = open_state(tables, folder, LEDGER)
    incoming_df = make_incoming_df(tables.spark)
    scoring.merge_and_rescore_all(store, incoming_df, tables.budgets())
    assert last_shuffle[LEDGER.name].startswith("rangepartitioning(_month")
    assert last_shuffle[SCORED.name].startswith("rangepartitioning(account_id")
    assert_same_rows(store.read(MONTH_EDGES), month_edges(store.read(LEDGER)))
    assert_same_rows(
        store.read(LEDGER),
        merge.deduplicate_transactions(
            merge.union_ledger(tables.ledger(), incoming_df)
        ),
    )
    assert_same_rows(
        store.read(SCORED),
        anomalies.merge_and_score(tables.ledger(), incoming_df, tables.budgets()),
    )


def test_heavily_duplicated_transaction_is_reduced_before_shuffle(spark, small_tasks):
    duplicates_df = make_df(
        spark,
        schemas.LEDGER_ENTRIES,
        [entry(seq, "2025-06-20", -7) for seq in range(1000)],
    )
    latest_df, is_partitioned_by_month = merge.deduplicate_by_month(duplicates_df)
    assert values(latest_df, "seq") == [999] and not is_partitioned_by_month


@pytest.mark.parametrize("copies, pieces", [(1, 0), (2, 2)])
def test_single_file_month_is_hashed_without_shuffling_counts(
    spark, tmp_path, folder, monkeypatch, copies, pieces
):
    files = [
        (
            1,
            7,
            "2025-07.json",
            '[{"merchant_clean": "CORNER PIZZA"}, {"merchant_clean": "PIZZA"}]',
        )
    ] * copies
    tables = write_tables(spark, tmp_path, month_files=files)
    row_counts = []
    original_embed = month_index.embed_pieces_sparsely
    monkeypatch.setattr(
        month_index,
        "embed_pieces_sparsely",
        lambda *args: row_counts.append(args[0].count()) or original_embed(*args),
    )
    month_index.build_month_index(tables, folder)
    month_vectors_df = (
        Store(spark, folder).read(month_index.VECTORS).filter("doc_kind = 'month'")
    )
    assert_same_rows(
        month_vectors_df.select("slots", "weights"),
        original_embed(tables.month_files(), ["file_id"], F.col("file_text")),
    )
    assert sum(row_counts) == pieces
