"""Incremental processing tests: check which rows, ranges and files are read, and that results match a full run."""

import os
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerspark import schemas
from ledgerspark.operators.anomalies import score_by_arrival
from ledgerspark.operators.merge import to_ledger_rows
from ledgerspark.plans import daily, publishing, scoring
from ledgerspark.plans.state import (
    CATEGORY_TAILS,
    LEDGER,
    MONTH_EDGES,
    MONTHS,
    SCORED,
    open_state,
    retag_published,
)
from ledgerspark.session import RANGE_ROWS
from ledgerspark.sources.ranges import MONTH_RANGES, AccountRanges
from ledgerspark.sources.store import Store, Table
from tests.support import (
    alert,
    make_arrow_table,
    entry,
    read_file_contents,
    make_df,
    values,
    write_tables,
)

NOTES = Table(
    "notes", "account_id bigint, month_key string, number bigint", MONTH_RANGES
)


def write_mail_file(tables, file_name: str, *messages: tuple) -> Path:
    path = Path(tables.folder, "alert_messages.parquet", file_name)
    path.parent.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schemas.ALERT_MESSAGES, list(messages)), path)
    return path


def corrupt_preserving_metadata(path: Path) -> None:
    """Overwrite a file with zeros so it cannot be parsed, preserving its size and access and modification times."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def count_stored_rows(folders: set[str]) -> int:
    files = [
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).glob("part-*")
    ]
    return sum(
        (
            pq.read_metadata(f).num_rows
            if f.suffix == ".parquet"
            else f.read_text().count("\n")
        )
        for f in files
    )


def assert_matches_full_rescore(store: Store, tables) -> None:
    scored_df = store.read(SCORED)
    expected_df = score_by_arrival(store.read(LEDGER), tables.budgets())
    assert values(scored_df, *scored_df.columns) == values(
        expected_df, *scored_df.columns
    )


def test_ranges_split_as_they_grow_and_isolate_hot_account(spark, folder, configure):
    configure({RANGE_ROWS: 10})
    accounts = [-(2**63), *range(-15, 15), *[2**62] * 40, 2**63 - 1]
    rows = [(account, "2025-07", i) for i, account in enumerate(accounts)] + [
        (3, "2025-08", -1)
    ]
    store = Store(spark, folder)
    ranges = AccountRanges(store, NOTES)
    ranges.replace(make_df(spark, NOTES.schema, rows))
    (hot_partition,) = ranges.holding(make_df(spark, NOTES.schema, rows[40:41]))
    assert set(values(store.read(NOTES, [hot_partition]), "account_id")) == {2**62}

    for account in (-(2**63), -7, -6, 3, 2**63 - 1):
        partitions = ranges.of_accounts(
            make_df(spark, "account_id bigint", [(account,)])
        )
        actual_rows = values(
            store.read(NOTES, partitions), "account_id", "month_key", "number"
        )
        assert (
            len(partitions) == 2
            and len(actual_rows) <= 20
            and {row for row in rows if row[0] == account} <= set(actual_rows)
        )

    new_rows = [(account, "2025-08", 0) for account in range(100, 130)]
    july_paths = store.folders(NOTES)[:-1]
    partitions = ranges.holding(make_df(spark, NOTES.schema, new_rows))
    ranges.replace(
        store.read(NOTES, partitions).union(make_df(spark, NOTES.schema, new_rows)),
        partitions,
    )
    assert store.folders(NOTES)[:-3] == july_paths
    assert values(store.read(NOTES), "account_id", "month_key", "number") == sorted(
        rows + new_rows
    )


def test_publishing_record_leaves_other_account_ranges_untouched(
    spark, tmp_path, folder, configure, opened
):
    configure({RANGE_ROWS: 20})
    history = [entry(seq, "2025-09-01", -seq, account=seq % 50) for seq in range(100)]
    tables = write_tables(spark, tmp_path, ledger_entries=history)
    publishing.rebuild_months(tables, folder)
    store = Store(spark, folder)
    contents_before = {path: read_file_contents(path) for path in store.folders(MONTHS)}
    lines_before = set(values(store.read(MONTHS), "value"))
    opened.clear()

    incoming_df = make_df(
        spark, schemas.LEDGER_ENTRIES, [entry(100, "2025-09-02", -1, account=25)]
    )
    publishing.upsert_months(store, tables, incoming_df)
    (replaced_path,) = contents_before.keys() - store.folders(MONTHS)
    assert len(contents_before) == 5 and opened & contents_before.keys() == {
        replaced_path
    }
    assert all(
        read_file_contents(path) == contents
        for path, contents in contents_before.items()
    )
    changed_lines = lines_before ^ set(values(store.read(MONTHS), "value"))
    assert sorted(line.split("\t")[:3] for line in changed_lines) == [
        ["25", "2025-09", record_no] for record_no in "223"
    ]


def test_daily_read_volume_is_independent_of_history_length(spark, tmp_path, opened):
    def count_rows_read_on_second_run(num_months: int) -> int:
        days = [
            f"{2023 + month_index // 12}-{month_index % 12 + 1:02d}-0{day}"
            for month_index in range(33 - num_months, 33)
            for day in "123456"
        ]
        combinations = enumerate(product(days, (1, 2, 3), ("Food", "Other")))
        history = [
            entry(seq, day, -seq, category, account=account)
            for seq, (day, account, category) in combinations
        ]
        history.append(entry(len(history), days[0], -0.5))
        (tmp_path / str(num_months)).mkdir()
        tables = write_tables(
            spark,
            tmp_path / str(num_months),
            ledger_entries=history,
            alert_master=history,
        )
        folder = str(tmp_path / f"state-{num_months}")
        old_mail_path = write_mail_file(
            tables,
            "first.parquet",
            *(alert(i, day, 0.25) for i, day in enumerate(days[::6])),
        )
        daily.run_daily(tables, folder)

        corrupt_preserving_metadata(old_mail_path)
        write_mail_file(
            tables,
            "day [2].parquet",
            alert(100, "2025-09-20", 9),
            alert(101, "2025-10-01", 9, account=2),
        )
        opened.clear()
        assert daily.run_daily(tables, folder).count() == 2
        store = Store(spark, folder)
        row_count = count_stored_rows(
            {path for path in opened if scoring.MONTHLY_LEVELS.name not in path}
        )
        assert store.read(CATEGORY_TAILS).count() == 3 * 2 * 4
        assert_matches_full_rescore(store, tables)
        return row_count

    # The count excludes the monthly histograms, which have a few rows each regardless of the number of accounts.
    assert count_rows_read_on_second_run(30) == pytest.approx(
        count_rows_read_on_second_run(3), rel=0.02
    )


def test_batches_with_late_and_updated_rows_match_full_rescore(
    spark, tmp_path, folder, configure, opened
):
    configure({RANGE_ROWS: 8})
    rng = Random(3)

    def make_row(seq: int, month: int) -> tuple:
        category = rng.choice(["Food"] * 4 + ["Other"] * 2 + ["Bills"])
        return entry(
            seq,
            f"2025-{month:02d}-{seq % 28 + 1:02d}",
            -seq,
            category,
            account=rng.randrange(6),
        )

    history = [
        make_row(seq, rng.randint(1, 8) if seq % 9 == 0 else seq // 30 + 1)
        for seq in range(240)
    ]
    tables = write_tables(spark, tmp_path, ledger_entries=history)
    store = open_state(tables, folder, LEDGER)

    def make_incoming_df(rows: list[tuple]):
        return to_ledger_rows(
            make_df(spark, schemas.LEDGER_ENTRIES, rows), "seq", "alert"
        )

    scoring.merge_and_rescore_all(store, make_incoming_df([]), tables.budgets())
    for first_seq in (300, 400):
        updated_rows = [
            (*row[:5], rng.choice(["Food", "Bills"]), None)
            for row in rng.sample(history, 25)
        ]
        late_rows = [
            make_row(seq, rng.randint(1, 9)) for seq in range(first_seq, first_seq + 9)
        ]
        history += late_rows
        assert (
            scoring.upsert_and_rescore(
                store, make_incoming_df(updated_rows + late_rows), tables.budgets()
            ).count()
            == 34
        )
        assert_matches_full_rescore(store, tables)

    retag_published(store, LEDGER, SCORED)
    edge_paths, ledger_paths, scored_paths, tail_paths = (
        set(store.folders(t)) for t in (MONTH_EDGES, LEDGER, SCORED, CATEGORY_TAILS)
    )
    opened.clear()
    scoring.upsert_and_rescore(
        store, make_incoming_df([make_row(500, 2)]), tables.budgets()
    )
    for paths, period in (
        (edge_paths, "2025-02"),
        (ledger_paths, "2025-02"),
        (scored_paths, "2025-02"),
        (tail_paths, "all"),
    ):
        (opened_partition,) = {path.rpartition("=")[2] for path in opened & paths}
        assert {opened_partition} < {
            path.rpartition("=")[2] for path in paths if f"={period}" in path
        }
    scoring.upsert_and_rescore(
        store, make_incoming_df(history[100:101]), tables.budgets()
    )
    assert len(opened & edge_paths) <= 10 < len(edge_paths) / 2
    assert_matches_full_rescore(store, tables)
