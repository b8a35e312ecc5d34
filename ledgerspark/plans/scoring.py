"""Jobs that score the ledger, tune detector thresholds and maintain the anomaly logs."""

import logging
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.operators import anomalies, evaluation, merge
from ledgerspark.operators.alerts import DEFAULT_BANK, Bank, alert_transactions
from ledgerspark.operators.anomalies import Thresholds
from ledgerspark.operators.common import filter_dated, with_month_key
from ledgerspark.operators.features import (
    ARRIVAL_ORDER,
    plan_account_pages,
    add_features,
)
from ledgerspark.operators.rescoring import (
    IncrementalRescorer,
    category_tails,
    get_month_edge_keys,
    get_month_edges_partitioned,
    month_edges,
    rescore,
    get_category_tail_keys,
)
from ledgerspark.operators.revisions import compute_point_in_time_flags
from ledgerspark.operators.skew import LookupTable, lookup_join
from ledgerspark.plans.state import (
    CATEGORY_TAILS,
    FULLY_SCORED,
    LEDGER,
    MASTER,
    MONTH_EDGES,
    NEW_ROW_PARTITIONS,
    SCORED,
    last_position,
    month_of_part,
    open_state,
    get_month_partitions,
    assign_positions,
    get_range_partitions,
)
from ledgerspark.session import run_concurrently
from ledgerspark.sources.outputs import Outputs
from ledgerspark.sources.ranges import AccountRanges
from ledgerspark.sources.store import (
    Partitioning,
    Store,
    Table,
    partition_by_quarter,
    get_partition_values,
)
from ledgerspark.sources.tables import Tables
from ledgerspark.sources.workspace import materialize

log = logging.getLogger(__name__)

ANOMALY_LOG = Table(
    "anomaly_log", schemas.ANOMALY_LOG, partition_by_quarter("txn_date")
)
DAILY_FINDINGS = Table(
    "anomalies_by_day", schemas.DAILY_FINDINGS, Partitioning("day", "run_day")
)
MONTHLY_COUNTS = Table(
    "monthly_anomaly_counts",
    schemas.MONTHLY_COUNTS,
    Partitioning("month", "left(string(month_start), 7)"),
)
MONTHLY_LEVELS = Table("monthly_threshold_levels", schemas.MONTHLY_LEVELS)
ACCOUNT_SWEEP = Table("account_threshold_sweep", schemas.ACCOUNT_SWEEP)
# Store each month's histogram with its counts so one aggregation produces both. Other readers ignore the histogram.
_COUNTS_AND_LEVELS = replace(MONTHLY_COUNTS, schema=schemas.MONTHLY_COUNTS_AND_LEVELS)

# Metadata key on the scored table: months changed since the last evaluation. If absent, all months are stale.
_UNEVALUATED = "unevaluated_months"

_THRESHOLDS_SCHEMA = "z_thresh double, budget_thresh double, other_ratio_thresh double, combine_logic string"


def load_thresholds(spark: SparkSession, folder: str) -> Thresholds:
    """Load the thresholds saved in the folder by ``tune_thresholds``, falling back to the defaults."""
    outputs = Outputs(spark, folder)
    if not outputs.has("thresholds"):
        return anomalies.DEFAULT_THRESHOLDS
    return Thresholds(
        **outputs.read_json("thresholds", _THRESHOLDS_SCHEMA).first().asDict()
    )


def get_scoring_fingerprint(store: Store, budgets: DataFrame) -> str:
    """Return a fingerprint that changes whenever the budgets or the store's thresholds change."""
    budget_hash = budgets.selectExpr("bit_xor(xxhash64(category, budget))").first()[0]
    return f"{load_thresholds(store.spark, store.folder)} with budgets {budget_hash}"


def merge_and_rescore_all(
    store: Store, incoming: DataFrame, budgets: DataFrame
) -> None:
    """Merge incoming rows into the stored ledger and run a full rescore. Does not commit."""
    combined = merge.union_ledger(store.read(LEDGER), incoming)
    deduplicated, ledger_is_partitioned = merge.deduplicate_by_month(combined)
    merged = filter_dated(
        AccountRanges(store, LEDGER.gathered(ledger_is_partitioned)).replace(
            deduplicated, like=combined
        )
    )
    pages = plan_account_pages(merged, ARRIVAL_ORDER).ranged()
    scored = anomalies.score_by_arrival(
        merged, budgets, load_thresholds(store.spark, store.folder), pages
    )

    def write_lookback_tables() -> None:
        edges, edges_are_partitioned = get_month_edges_partitioned(merged)
        edges = AccountRanges(
            store, MONTH_EDGES.gathered(edges_are_partitioned)
        ).replace(edges, like=with_month_key(merged))
        AccountRanges(store, CATEGORY_TAILS).replace(category_tails(edges))

    run_concurrently(
        store.spark,
        lambda: AccountRanges(store, SCORED.gathered(pages.in_ranges)).replace(
            scored, like=merged
        ),
        write_lookback_tables,
        lambda: last_position(store, LEDGER),
    )
    store.progress[FULLY_SCORED] = get_scoring_fingerprint(store, budgets)


def upsert_and_rescore(
    store: Store, incoming: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Upsert deduplicated, dated ledger rows and rescore only the rows they can affect. Does not commit.

    Reads only the affected account ranges of the incoming months and of ``category_tails``. Replacing a scored row
    also reads those ranges of ``month_edges`` and of subsequent months. Accounts with unscored history are scored in
    full. ``incoming`` is evaluated more than once. Returns the incoming rows with their scores.
    """
    last_seq = last_position(store, LEDGER)
    incoming, partitions = assign_positions(
        store, LEDGER, incoming
    ), get_range_partitions(store, LEDGER, incoming)
    existing = store.read(LEDGER, partitions)
    retained, replaced = merge.split_replaced(existing, incoming)
    AccountRanges(store, LEDGER).replace(
        retained.unionByName(incoming), partitions, like=existing.unionByName(incoming)
    )

    tail_ranges = AccountRanges(store, CATEGORY_TAILS)
    edge_ranges = AccountRanges(store, MONTH_EDGES)
    tail_partitions = tail_ranges.of_accounts(incoming)
    accounts = incoming.select("account_id").distinct()
    stored_tails = store.read(CATEGORY_TAILS, tail_partitions)
    account_lookup = LookupTable(accounts, ["account_id"])
    unscored = incoming
    affected_tails = account_lookup.join(stored_tails, "left_semi")
    if FULLY_SCORED not in store.progress:
        unscored = _union_account_history(
            store,
            incoming,
            accounts.join(stored_tails, "account_id", "left_anti"),
            last_seq,
        )
    if not tail_partitions or replaced.isEmpty():
        rescorer = IncrementalRescorer(unscored, affected_tails)
    else:
        replaced = materialize(replaced, "replaced-rows")
        rescorer = IncrementalRescorer(
            unscored,
            affected_tails,
            replaced,
            store.read(MONTH_EDGES, edge_ranges.of_accounts(replaced)),
        )

    partitions = get_range_partitions(
        store,
        SCORED,
        rescorer.reopened.withColumn("txn_date", F.col("month_key").cast("date")),
    )
    scored = store.read(SCORED, partitions)
    scoring_input = rescorer.rows_to_score(scored)

    def write_scores() -> DataFrame:
        pages = plan_account_pages(scoring_input, ARRIVAL_ORDER)
        # With no existing scores to merge in, the scoring tasks can write their output directly.
        pages = pages if store.folders(SCORED, partitions) else pages.ranged()
        rescored = rescore(
            scoring_input, budgets, load_thresholds(store.spark, store.folder), pages
        )
        sizing_rows = scored.unionByName(
            scoring_input.filter("still_right is null and not is_lead_in"),
            allowMissingColumns=True,
        )
        score_ranges = AccountRanges(store, SCORED.gathered(pages.in_ranges))
        return score_ranges.replace(
            rescorer.unchanged(scored).unionByName(rescored),
            partitions,
            like=sizing_rows,
        )

    def write_edges() -> None:
        edge_partitions = edge_ranges.holding(rescorer.reopened)
        unchanged = rescorer.unchanged(store.read(MONTH_EDGES, edge_partitions))
        affected = scoring_input.filter("not is_lead_in")
        sizing_rows = unchanged.select("account_id", "month_key").union(
            get_month_edge_keys(affected)
        )
        edge_ranges.replace(
            unchanged.unionByName(month_edges(affected)),
            edge_partitions,
            like=sizing_rows,
        )

    def write_tails() -> None:
        unchanged = account_lookup.join(stored_tails, "left_anti")
        sizing_rows = unchanged.select("account_id").union(
            get_category_tail_keys(scoring_input)
        )
        tail_ranges.replace(
            unchanged.unionByName(category_tails(scoring_input)),
            tail_partitions,
            like=sizing_rows,
        )

    written_scores, *_ = run_concurrently(
        store.spark, write_scores, write_edges, write_tails
    )
    if _UNEVALUATED in (metadata := store.notes(SCORED)):
        metadata[_UNEVALUATED] = sorted(
            {*metadata[_UNEVALUATED], *map(month_of_part, partitions)}
        )
    return written_scores.filter(F.col("seq") > last_seq)


def count_new_scores(store: Store) -> dict[str, int]:
    """Count the new scored rows and how many of them are flagged."""
    new_scores = store.read(SCORED, NEW_ROW_PARTITIONS).filter(merge.is_new())
    return (
        new_scores.selectExpr(
            "count(*) as new_rows", "count_if(any_anomaly) as newly_flagged_rows"
        )
        .first()
        .asDict()
    )


def evaluate_scores(store: Store) -> dict[str, int]:
    """Refresh the evaluation tables from the stored scores and return the scored row count. Does not commit.

    Writes ``monthly_anomaly_counts``, ``account_threshold_sweep`` (agreement of 18 threshold settings with each
    account's scored flags) and ``threshold_sweep`` (their agreement with the default flags across all accounts).
    Reads only the months rescored since the last evaluation.
    """
    stale_months = store.notes(SCORED).get(_UNEVALUATED)
    if stale_months != []:
        if stale_months is None:
            for table in (MONTHLY_COUNTS, MONTHLY_LEVELS, ACCOUNT_SWEEP):
                store.clear(table)
        old_histograms = store.read(_COUNTS_AND_LEVELS, stale_months)
        scored = store.read(SCORED, stale_months and get_month_partitions(stale_months))
        new_histograms = store.replace(
            _COUNTS_AND_LEVELS,
            evaluation.build_monthly_histograms(scored),
            stale_months,
        )

        def write_global_sweep() -> None:
            unchanged = store.read(MONTHLY_LEVELS).filter(
                ~F.col("month_key").isin(stale_months or [])
            )
            levels = store.replace(
                MONTHLY_LEVELS,
                unchanged.union(
                    evaluation.sum_histograms_by_month(new_histograms)
                ).hint("rebalance"),
            )
            sweep = evaluation.sweep_histogram(levels, evaluation.SWEEP_GRID)
            Outputs(store.spark, store.folder).write_csv("threshold_sweep", sweep)

        account_sweep = evaluation.update_account_sweep(
            store.read(ACCOUNT_SWEEP), old_histograms, new_histograms
        )
        run_concurrently(
            store.spark,
            write_global_sweep,
            lambda: store.replace(ACCOUNT_SWEEP, account_sweep),
        )
        store.notes(SCORED)[_UNEVALUATED] = []
    return (
        store.read(MONTHLY_LEVELS)
        .selectExpr("zeroifnull(sum(count)) as scored_rows")
        .first()
        .asDict()
    )


def score_ledger(tables: Tables, folder: str) -> DataFrame:
    """Merge the alert master's new rows into the stored ledger, rescore all history, and return the scored rows.

    Also writes the evaluation tables (see ``evaluate_scores``). If the master is empty, the ledger is scored as is
    and nothing is written.
    """
    store = open_state(tables, folder, LEDGER, MASTER)
    incoming = merge.get_unmerged_alerts(store.read(MASTER, NEW_ROW_PARTITIONS))
    if store.read(MASTER).isEmpty():
        thresholds = load_thresholds(tables.spark, folder)
        return anomalies.merge_and_score(
            store.read(LEDGER), incoming, tables.budgets(), thresholds
        )
    merge_and_rescore_all(store, incoming, tables.budgets())
    counts = evaluate_scores(store) | count_new_scores(store)
    store.commit(scoring_counts=counts)
    log.info("scored the ledger: %s", counts)
    return store.read(SCORED)


def tune_thresholds(
    tables: Tables,
    folder: str,
    test_from: date = date(2025, 1, 1),
    grid: evaluation.ThresholdGrid = evaluation.TUNING_GRID,
) -> DataFrame:
    """Tune thresholds on labeled rows dated before ``test_from`` and return metrics for the train and test splits.

    The selected setting is saved as ``thresholds`` and picked up by scoring jobs that use the same folder.
    """
    split_col = (
        F.when(F.col("txn_date") < test_from, "train")
        .otherwise("test")
        .alias("split_name")
    )
    features = evaluation.with_verdicts(
        add_features(tables.ledger(), tables.budgets()), tables.reviews()
    )
    tuning_features = features.select(
        split_col, "z_score", "budget_utilization", "other_share", "verdict"
    )
    labeled = materialize(tuning_features.filter("verdict is not null"), "judged")
    thresholds = evaluation.learn_thresholds(
        labeled.filter("split_name = 'train'"), grid
    )
    threshold_cols = {name: F.lit(value) for name, value in asdict(thresholds).items()}
    thresholds_df = (
        tables.spark.range(1, numPartitions=1).withColumns(threshold_cols).drop("id")
    )
    Outputs(tables.spark, folder).write_json("thresholds", thresholds_df)
    return evaluation.compute_split_metrics(
        labeled, thresholds, ["train", "test"]
    ).withColumns(threshold_cols)


def log_anomalies(store: Store, flagged: DataFrame, load_no: int) -> None:
    """Upsert a batch of flagged rows, identified by ``row_id``, into the affected quarterly log partitions."""
    batch = flagged.withColumn("load_no", F.lit(load_no)).select(
        schemas.column_names(schemas.ANOMALY_LOG)
    )
    batch = materialize(batch, "findings")
    quarters = get_partition_values(batch, ANOMALY_LOG.partitioning.expression)
    store.replace(
        ANOMALY_LOG,
        merge.merge_anomaly_log(store.read(ANOMALY_LOG, quarters), batch),
        quarters,
    )
    store.commit()


def log_pending_anomalies(
    tables: Tables, folder: str, first_load: int = 1
) -> DataFrame:
    """Log anomalies in unpublished rows, then in unmerged alerts, and return the full log."""
    store = open_state(tables, folder, LEDGER, MASTER)
    ledger = merge.with_provenance(store.read(LEDGER))
    budgets = tables.budgets()
    thresholds = load_thresholds(tables.spark, folder)
    log_anomalies(
        store,
        anomalies.score_unpublished(ledger, budgets, thresholds).filter("any_anomaly"),
        first_load,
    )
    incoming = merge.get_unmerged_alerts(store.read(MASTER, NEW_ROW_PARTITIONS))
    log_anomalies(
        store,
        anomalies.new_anomalies(ledger, incoming, budgets, thresholds),
        first_load + 1,
    )
    return store.read(ANOMALY_LOG)


def replay_backlog(
    tables: Tables, folder: str, run_day: date | None = None, bank: Bank = DEFAULT_BANK
) -> DataFrame:
    """Backfill ``anomalies_by_day`` with the anomalies each daily run would have raised for an email backlog.

    Each backlog day overwrites only its own partition, even if it has no anomalies. Pass ``run_day`` to rerun a
    single day. Returns the full log.
    """
    fetched = materialize(
        alert_transactions(tables.messages(), tables.rules(), bank), "fetched"
    )
    unseen = materialize(merge.find_unseen_alerts(tables.master(), fetched), "unseen")
    incoming = unseen.withColumns(
        {"seq": F.col("message_id"), "arrival": F.to_date("landed_at")}
    )
    flagged = compute_point_in_time_flags(
        tables.ledger(), incoming, tables.budgets()
    ).filter("any_anomaly")
    findings = flagged.withColumnRenamed("arrival", "run_day").drop(
        "seq", "landed_at", "any_anomaly"
    )
    days = (
        get_partition_values(fetched, "date(landed_at)")
        if run_day is None
        else [str(run_day)]
    )
    store = Store(tables.spark, folder)
    store.replace(
        DAILY_FINDINGS,
        findings if run_day is None else findings.filter(F.col("run_day") == run_day),
        days,
    )
    store.commit()
    return store.read(DAILY_FINDINGS)


def _union_account_history(
    store: Store, incoming: DataFrame, accounts: DataFrame, last_seq: int
) -> DataFrame:
    """Union the incoming rows with the deduplicated, dated transaction history of the given accounts."""
    if accounts.isEmpty():
        return incoming
    ledger = store.read(LEDGER, AccountRanges(store, LEDGER).of_accounts(accounts))
    history = lookup_join(
        filter_dated(ledger).filter(F.col("seq") <= last_seq),
        accounts,
        ["account_id"],
        "left_semi",
    )
    return materialize(
        incoming.unionByName(
            merge.deduplicate_transactions(merge.with_provenance(history))
        ),
        "fresh-rows",
    )
