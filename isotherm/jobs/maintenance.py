"""Result store maintenance: backup, restore, compaction and recomputing months.

Each job writes to a staging location and commits atomically. If it fails or is interrupted,
readers still see the previous data and the job can safely be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm import files, schemas
from isotherm.jobs.charts import export_series
from isotherm.operators import store as store_rows
from isotherm.operators.charts import build_chart_series, compare_charts
from isotherm.operators.messages import decode
from isotherm.operators.skew import join_facts
from isotherm.operators.statistics import build_monthly_histogram, summarize_months
from isotherm.sources.result_store import ResultStore
from isotherm.sources.tables import export_csv
from isotherm.workspace import cached, materialize


class VerificationError(RuntimeError):
    """The staged output failed verification and was not committed."""


def back_up(
    store: ResultStore, backup: ResultStore, keep_replaced_files: bool = True
) -> None:
    """Copy every store file to the backup, overwriting existing copies, and verify row checksums.

    Files that exist only in the backup are retained. If ``keep_replaced_files`` is False, such a
    file is deleted when all of its station-months are present in the store.
    """
    store_df = store.read_whole()
    superseded_names = store.file_names()
    if not keep_replaced_files:
        backup_files = store_rows.flag_missing_keys(backup.read(), store_df).groupBy(
            "file_name"
        )
        backup_files = backup_files.agg(F.bool_or("key_was_missing").alias("is_needed"))
        superseded_names = superseded_names.union(
            backup_files.filter(~F.col("is_needed")).select("file_name")
        ).distinct()
    with backup.rewriting() as staging:
        store.copy_to(staging.location)
        backup.copy_to(staging.location, except_names=superseded_names)
        staged_checksums = store_rows.compute_file_checksums(
            staging.read_whole(strict=False)
        )
        if (
            mismatch := store_rows.compute_file_checksums(store_df)
            .subtract(staged_checksums)
            .first()
        ):
            raise VerificationError(
                f"The copy of {mismatch.file_name} doesn't match the store"
            )


def back_up_incremental(store: ResultStore, backup: ResultStore) -> DataFrame:
    """Copy only new or changed files to the backup, and return a per-file report.

    The ``action`` is "copied", "replaced", "skipped" for an up-to-date copy, or "kept" for a file
    that exists only in the backup. Rows moved by maintenance jobs no longer have their own file, so
    a change to any of them triggers a full backup.
    """
    status = F.col("status")
    action = (
        F.when(status == "not_backed_up", "copied")
        .when(status == "differs", "replaced")
        .when(status == "same", "skipped")
        .otherwise("kept")
    )
    comparison_df = store_rows.compare_files(
        store.read_whole(), backup.read_whole(strict=False)
    )
    comparison_df = materialize(comparison_df.withColumn("action", action))
    needs_copy = F.col("action").isin("copied", "replaced")
    changed_files = comparison_df.filter(needs_copy).join(
        store.csv_files(), "file_name", "left"
    )
    if changed_files.filter(F.col("uri").isNull()).isEmpty():
        backup.copy_in(changed_files)
    else:
        back_up(store, backup)

    counts_after = backup.read_whole(strict=False).groupBy("file_name").count()
    report = comparison_df.join(counts_after, "file_name", "left").select(
        "file_name",
        "action",
        F.col("backup_rows").alias("rows_before"),
        F.when(needs_copy, F.col("store_rows")).otherwise(0).alias("rows_copied"),
        F.coalesce("count", F.lit(0)).alias("rows_after"),
    )
    return materialize(report)


def restore_missing_files(store: ResultStore, backup: ResultStore) -> DataFrame:
    """Restore the files that exist only in the backup, and return their rows.

    ``key_was_missing`` flags rows whose station-month was entirely absent from the store.
    """
    existing_df = store.read()
    label = store.new_label()
    with store.new_part(label) as staging_dir:
        backup.copy_to(staging_dir, except_names=store.file_names())
    restored_df = ResultStore(store.spark, store.find_part(label)).read()
    return store_rows.flag_missing_keys(restored_df, existing_df)


def run_recovery_drill(
    store: ResultStore, backup: ResultStore, location: str
) -> DataFrame:
    """Rebuild the store from the backup alone, and report which charts would be lost or differ.

    The rebuilt ``store`` and its ``charts`` are written under ``location``, which must be new.
    """
    with files.staged(store.spark, f"{location}/store") as staging_dir:
        backup.copy_to(staging_dir)
    recovered_series = export_series(
        ResultStore(store.spark, f"{location}/store"), f"{location}/charts"
    )
    return compare_charts(
        build_chart_series(store_rows.to_typed_rows(store.read())), recovered_series
    )


def compact(store: ResultStore) -> DataFrame:
    """Compact the store into a few large files, deduplicating identical files.

    Extra columns are included in the comparison, so two polls with equal statistics are both kept.
    Returns the compacted rows, where ``copies`` is the number of identical files that each row's
    source file represents.
    """
    store_df = store.read_whole()
    unique_files = materialize(store_rows.deduplicate_files(store_df))
    expected_count = unique_files.agg(F.sum("file_rows")).first()[0] or 0
    deduplicated_df = join_facts(
        store_df, unique_files.drop("file_rows"), ["file_name"], stored=True
    )
    with store.rewriting() as staging:
        staging.move_in(deduplicated_df.hint("rebalance"))
        if (actual_count := staging.moved_rows().count()) != expected_count:
            raise VerificationError(
                f"The compacted store has {actual_count} rows instead of {expected_count}"
            )
    return store.moved_rows(f"{schemas.STORED_ROWS_SCHEMA}, copies bigint")


def recompute_months(
    store: ResultStore, log: DataFrame, quarantine: ResultStore
) -> DataFrame:
    """Recompute each station-month in ``log`` from the log alone, and upsert it into the store.

    Rows without a valid key are moved to ``quarantine``. Returns the updated store as typed rows,
    with the ``action`` taken on each: "replaced", "inserted" or "kept".
    """
    existing_df = store.read_whole()
    invalid_df = existing_df.filter(~store_rows.has_valid_key())
    if quarantine.live_parts():
        invalid_df = store_rows.find_files_missing_from(quarantine.read(), invalid_df)
    quarantine.move_in(invalid_df)

    join_keys = list(schemas.STORE_KEY)
    existing_keys = (
        store_rows.filter_valid_keys(existing_df)
        .select(*join_keys, F.lit("replaced").alias("action"))
        .distinct()
    )
    with cached(build_monthly_histogram(decode(log))) as histogram:
        recomputed_df = summarize_months(histogram).join(
            existing_keys, join_keys, "left"
        )
        recomputed_df = materialize(recomputed_df.fillna("inserted", ["action"]))
    with store.rewriting() as staging:
        staging.move_in(store_rows.exclude_months(existing_df, recomputed_df))
        staging.append(recomputed_df.drop("action"))

    upserted_df = recomputed_df.drop("readings")
    unchanged_df = store_rows.cast_columns(store.moved_rows()).withColumn(
        "action", F.lit("kept")
    )
    return upserted_df.union(
        unchanged_df.select(
            *(F.col(name).cast(dtype) for name, dtype in upserted_df.dtypes)
        )
    )


def export_typed(store: ResultStore, location: str) -> DataFrame:
    """Write valid rows to ``typed`` as CSV, and invalid rows unchanged to ``quarantine``."""
    store_df = store.read()
    store_df.filter(~store_rows.has_valid_key()).write.parquet(f"{location}/quarantine")
    return export_csv(
        store_rows.to_typed_rows(store_df).drop("written_at"), f"{location}/typed"
    )
