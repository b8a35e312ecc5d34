"""Tests for readers, writers, the state store and scratch storage."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import month_files, statements
from ledgerspark.operators.categories import assign_category
from ledgerspark.sources import folders, workspace
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.store import Partitioning, Store, Table
from ledgerspark.sources.tables import Tables
from tests.support import alert, read_file_contents, make_df, values

NUMBERS = Table("numbers", "id bigint", Partitioning("parity", "id % 2"))
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_writes_become_visible_atomically_on_commit(spark, folder):
    other_table = Table("other", "id bigint")
    store = Store(spark, folder)
    store.replace(NUMBERS, spark.range(4))
    store.append(other_table, spark.range(2))
    assert Store(spark, folder).read(NUMBERS).isEmpty()
    store.commit(batch=3)
    reopened = Store(spark, folder)
    assert (
        reopened.read(NUMBERS).count(),
        reopened.read(other_table).count(),
        reopened.progress,
    ) == (4, 2, {"batch": 3})


def test_failed_write_preserves_previous_state(spark, folder):
    store = Store(spark, folder)
    store.replace(NUMBERS, spark.range(4))
    store.commit()
    with pytest.raises(SPARK_ERRORS):
        store.replace(
            NUMBERS,
            store.read(NUMBERS).selectExpr(
                "if(id = 3, raise_error('lost'), id + 10) as id"
            ),
        )
    assert values(Store(spark, folder).read(NUMBERS), "id") == [0, 1, 2, 3]


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, folder):
    store = Store(spark, folder)
    store.replace(NUMBERS, spark.range(4))
    even_folders = store.folders(NUMBERS, ["0"])
    original_files = read_file_contents(folder)
    store.replace(NUMBERS, spark.range(11, 12), ["1"])
    assert values(store.read(NUMBERS), "id") == [0, 2, 11]
    assert (
        store.folders(NUMBERS, ["0"]) == even_folders
        and store.superseded(NUMBERS) == []
    )
    store.replace(NUMBERS, store.read(NUMBERS))
    assert (
        len(store.superseded(NUMBERS)) == 2
        and original_files.items() <= read_file_contents(folder).items()
    )


def test_partition_overwrite_migrates_external_files_and_previous_partitioning(
    spark, tmp_path, folder
):
    spark.range(6).write.parquet(str(tmp_path / "given"))
    store = Store(spark, folder)
    store.adopt(NUMBERS, str(tmp_path / "given"))
    for table in (
        NUMBERS,
        replace(NUMBERS, partitioning=Partitioning("third", "id % 3")),
    ):
        store.replace(table, store.read(table, ["1"]), ["1"])
        assert values(store.read(table), "id") == list(range(6))
    assert values(store.read(table, ["1"]), "id") == [1, 4]


def test_copied_store_reads_its_own_files(spark, tmp_path, folder):
    store = Store(spark, folder)
    store.replace(NUMBERS, spark.range(4))
    store.commit()
    copied_store = Store(spark, str(shutil.copytree(folder, tmp_path / "copy")))
    assert copied_store.read(NUMBERS).count() == 4 and all(
        "/copy/" in path for path in copied_store.folders(NUMBERS)
    )


def test_concurrent_commit_is_rejected(spark, folder):
    first_writer = Store(spark, folder)
    second_writer = Store(spark, folder)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_csv_round_trip_preserves_text(spark, folder):
    schema = "id bigint, text string"
    rows = list(
        enumerate(
            [
                " padded ",
                'a,"b"',
                "two\nlines\r",
                "back\\slash\\",
                "#hash",
                "é\t",
                "id",
                None,
            ]
        )
    )
    outputs = Outputs(spark, folder)
    outputs.write_csv("texts", make_df(spark, schema, [(99, "replaced")]))
    outputs.write_csv("texts", make_df(spark, schema, rows[:4]))
    files_before_append = read_file_contents(folder)
    outputs.append_csv(
        "texts",
        make_df(spark, schema, rows[4:]).select("text", F.lit(0).alias("extra"), "id"),
        schema,
    )
    assert values(outputs.read_csv("texts", schema), "id", "text") == rows
    assert files_before_append.items() <= read_file_contents(folder).items()


def test_reads_statement_csvs_from_account_folders(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 20})
    exports_dir = tmp_path / "statement_lines"
    for name, text in {
        "7/b.csv": "Date,Name,Out,In,Card\n2025-01-03,Three,3,,x\n",
        "7/a 1+1.csv": '\ufeffDate,Name,Out,In,Card\r\n2025-01-02,"Two, Ltd",2,,x\r\n2025-01-01,One,,1,x',
        "8/b.csv": "Date,Name,Out,In,Card\n2025-01-04,cut",
        "README.txt": "Not an export.",
    }.items():
        (exports_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (exports_dir / name).write_bytes(text.encode())
    lines = Tables(spark, str(tmp_path), exports_have_header=True).statement_lines()
    assert lines.dtypes == make_df(spark, schemas.STATEMENT_LINES, []).dtypes
    assert values(lines.filter("line_no = 1"), "line_id", "file_name") == [
        (1, "a 1+1.csv"),
        (4, "b.csv"),
        (6, "b.csv"),
    ]
    transactions = statements.load_transactions(lines)
    assert values(transactions, "line_id", "merchant") == [
        (2, "Two, Ltd"),
        (3, "One"),
        (5, "Three"),
    ]

    assert values(
        folders.scan_statement_csv(spark, str(exports_dir / "7/b.csv"), header=True),
        "debit",
    ) == ["3"]
    with pytest.raises(SPARK_ERRORS):
        folders.scan_statement_csv(spark, str(exports_dir / "8")).collect()


def test_reads_month_files_from_account_folders(spark, tmp_path):
    text = '[\n  {"amount": -1.5},\n  {"amount": 2}\n]\n'
    (tmp_path / "month_files/7").mkdir(parents=True)
    (tmp_path / "month_files/7/2025-07.json").write_text(text)
    (tmp_path / "month_files/7/2025-07 copy.json").write_text(text)
    (tmp_path / "month_files/README.txt").write_text("Not a month.")
    (tmp_path / "month_files/2025-08.json").write_text(text)
    files = Tables(spark, str(tmp_path)).month_files()
    documents = month_files.to_file_documents(files)
    assert values(documents, "account_id", "month_key", "doc_text", "record_count") == [
        (7, "2025-07", text, 2)
    ]
    assert values(month_files.validate_files(files), "problem") == [
        None,
        *["wrong_name"] * 3,
    ]


def test_reads_single_account_files_without_account_folders(spark, tmp_path):
    (tmp_path / "month_files").mkdir()
    (tmp_path / "month_files/2025-07.json").write_text('[{"amount": -1.5}]')
    (tmp_path / "statement_lines.csv").write_text("2025-01-03,Three,3,,x\n")
    tables = Tables(spark, str(tmp_path), account_id=5)
    assert values(tables.month_records(), "account_id", "month_key", "amount") == [
        (5, "2025-07", -1.5)
    ]
    assert values(
        statements.load_transactions(tables.statement_lines()), "account_id", "amount"
    ) == [(5, -3)]


def test_reads_alert_messages_from_json(spark, folder):
    messages = make_df(spark, schemas.ALERT_MESSAGES, [alert(1, "2025-09-30", 5)])
    messages.write.json(f"{folder}/alert_messages")
    assert Tables(spark, folder).messages().collect() == messages.collect()


def test_default_rules_budgets_and_events(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    expected = {
        "CAW MARKET LAKESIDE": "Grocery",
        "MOBILE PAYMENT": "Utility",
        "LAWN DEPOT": "Food",
        "LIBRARY": "Other",
    }
    merchants = make_df(spark, "merchant_clean string", [(name,) for name in expected])
    assert (
        dict(
            values(
                assign_category(merchants, tables.rules()), "merchant_clean", "category"
            )
        )
        == expected
    )
    assert (tables.budgets().count(), tables.events().count()) == (8, 3)


def test_scratch_path_is_under_checkpoint_folder(spark):
    checkpoint_dir = Path(
        workspace.get_checkpoint_folder(spark).removeprefix("file://")
    )
    assert (
        checkpoint_dir
        in Path(workspace.new_scratch_path(spark, "x").removeprefix("file:")).parents
    )


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with workspace.scratch_scope(spark) as retain:
        temp_df = workspace.materialize(spark.range(3), "passing")
        retained_df = retain(temp_df, "kept")
        temp_file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_folder(master):
    def make_stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        workspace.get_checkpoint_folder(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_stub_session({}))
