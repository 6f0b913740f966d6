"""Tests for backup, restore, compaction and upsert of CSV result stores on disk."""

import gzip
import json
import os
from collections import Counter
from datetime import datetime

import pytest

from isotherm import schemas
from isotherm.jobs import maintenance
from isotherm.plans.sql import load_expected_sql
from isotherm.plans.store import recovery_drill
from isotherm.sources import result_store
from isotherm.sources.result_store import ResultStore
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import count_rows_by_value, crash, read_file_contents, frame

MAY, JUNE, JULY = (f"164,2004,2004-0{month},1.5,2.0,1.0,1.0" for month in (5, 6, 7))
INVALID_KEY_LINE = "164,1999,2004-05,1.5,2.0,1.0,1.0"


@pytest.fixture
def store_of(spark, tmp_path):
    def create_store(name, **files):
        (tmp_path / name).mkdir()
        for mtime, (file_stem, rows) in enumerate(files.items()):
            path = tmp_path / name / f"{file_stem}.csv"
            path.write_text("\n".join([",".join(schemas.STORE_COLUMNS), *rows]))
            os.utime(path, (mtime, mtime))
        return ResultStore(spark, str(tmp_path / name))

    return create_store


def list_stored_months(store):
    return sorted(
        count_rows_by_value(store.read(), "file_name", "year_month").elements()
    )


def test_backup_replaces_corrupt_files_and_retains_backup_only_files(
    store_of, tmp_path
):
    store = store_of("store", a=[MAY, MAY], b=[JUNE])
    backup = store_of("backup", a=[JULY], lost=[JULY])
    files_before = read_file_contents(tmp_path / "store")
    for _ in range(2):
        maintenance.back_up(store, backup)
        assert list_stored_months(backup) == [
            *list_stored_months(store),
            ("lost.csv", "2004-07"),
        ]
    assert read_file_contents(tmp_path / "store") == files_before


def test_corrupt_copy_does_not_overwrite_backup(store_of, monkeypatch):
    store = store_of("store", a=[MAY])
    backup = store_of("backup", a=[JULY])
    monkeypatch.setattr(store, "copy_to", store_of("spoiled", a=[MAY[:-1]]).copy_to)
    with pytest.raises(maintenance.VerificationError, match="a.csv"):
        maintenance.back_up(store, backup)
    assert list_stored_months(backup) == [("a.csv", "2004-07")]
    monkeypatch.undo()
    maintenance.back_up(store, backup)
    assert list_stored_months(backup) == [("a.csv", "2004-05")]


def test_restore_adds_only_missing_files_and_is_idempotent(store_of, tmp_path):
    store = store_of("store", a=[MAY])
    backup = store_of("backup", a=[JULY], lost=[MAY, JUNE])
    files_before = read_file_contents(tmp_path / "backup")
    restored_counts = count_rows_by_value(
        maintenance.restore_missing_files(store, backup),
        "year_month",
        "key_was_missing",
    )
    assert restored_counts == Counter([("2004-05", False), ("2004-06", True)])
    assert maintenance.restore_missing_files(store, backup).isEmpty()
    assert list_stored_months(store) == [
        ("a.csv", "2004-05"),
        ("lost.csv", "2004-05"),
        ("lost.csv", "2004-06"),
    ]
    assert read_file_contents(tmp_path / "backup") == files_before


def test_compaction_deduplicates_files_and_writes_single_file(store_of):
    store = store_of(
        "store", z=[MAY, JUNE], replay=[JUNE, MAY], other=[MAY, JUNE, JUNE]
    )
    retained_counts = count_rows_by_value(
        maintenance.compact(store), "file_name", "copies"
    )
    assert retained_counts == Counter({("z.csv", 2): 2, ("other.csv", 1): 3})
    assert store.read().count() == 5
    assert len(store.moved_rows().inputFiles()) == 1


def test_compaction_aborts_on_row_count_mismatch(store_of, monkeypatch):
    store = store_of("store", a=[MAY, JUNE])
    original_move_in = ResultStore.move_in
    monkeypatch.setattr(
        ResultStore, "move_in", lambda self, df: original_move_in(self, df.limit(1))
    )
    with pytest.raises(maintenance.VerificationError, match="1 rows instead of 2"):
        maintenance.compact(store)
    assert list_stored_months(store) == [("a.csv", "2004-05"), ("a.csv", "2004-06")]


def test_upsert_is_crash_safe_and_idempotent(spark, store_of):
    store = store_of("store", a=[MAY, JUNE, INVALID_KEY_LINE], b=[MAY])
    quarantine = store_of("set_aside")
    payload = json.dumps(
        {"timestamp": "2004-05-06", "station_id": 164, "temperature": 8.5}
    )
    log_df = frame(
        spark,
        schemas.MESSAGE_LOG_SCHEMA,
        [(0, 0, datetime(2024, 1, 1), payload.encode())],
    )
    months_before = list_stored_months(store)
    with crash(result_store, "write_csv"):
        maintenance.recompute_months(store, log_df, quarantine)
    assert list_stored_months(store) == months_before

    for _ in range(2):
        maintenance.recompute_months(store, log_df, quarantine)
        averages = count_rows_by_value(
            store.read(), "year_month", "average_temperature"
        )
        assert averages == Counter([("2004-05", "8.5"), ("2004-06", "1.5")])
    assert count_rows_by_value(quarantine.read(), "year") == Counter([("1999",)])


def test_typed_export_quarantines_invalid_keys_unchanged(spark, store_of, tmp_path):
    typed_df = maintenance.export_typed(
        store_of("store", a=[MAY, INVALID_KEY_LINE]), str(tmp_path)
    )
    assert count_rows_by_value(typed_df) == Counter(
        [("a.csv", 164, 2004, "2004-05", 1.5, 2.0, 1.0, 1.0, 0)]
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert count_rows_by_value(quarantined_df, *schemas.STORE_COLUMNS) == Counter(
        [tuple(INVALID_KEY_LINE.split(","))]
    )


def test_files_of_any_extension_are_copied_byte_for_byte(spark, store_of, tmp_path):
    store = store_of("my store")
    backup = ResultStore(spark, str(tmp_path / "backup"))
    csv_bytes = f"{','.join(schemas.STORE_COLUMNS)},note\r\n{MAY},checked\r\n".encode()
    original_files = {
        "a b+%.csv": csv_bytes,
        "b.csv.gz": gzip.compress(csv_bytes),
        "C.CSV": csv_bytes,
    }
    for name, content in original_files.items():
        (tmp_path / "my store" / name).write_bytes(content)
    maintenance.back_up(store, backup)
    report_df = maintenance.run_recovery_drill(store, backup, str(tmp_path / "drill"))
    assert read_file_contents(tmp_path / "drill/store") == original_files
    assert count_rows_by_value(report_df, "status") == Counter([("same",)])
    assert count_rows_by_value(backup.read()) == count_rows_by_value(store.read())


def test_compaction_fails_on_non_result_file(store_of, tmp_path):
    store = store_of("store", a=[MAY])
    (tmp_path / "store/notes.txt").write_text("not a result")
    with pytest.raises(result_store.UnreadableFileError, match="notes.txt"):
        maintenance.compact(store)


def test_extra_columns_affect_deduplication_and_survive_maintenance(spark, store_of):
    schema = (
        f"{schemas.MONTHLY_RESULT_SCHEMA}, poll_start timestamp_ntz, readings bigint"
    )
    poll_rows = [
        (164, 2004, "2004-05", 1.5, 2.0, 1.0, 1.0, datetime(2024, 1, day), 3)
        for day in (1, 2)
    ]
    store = store_of("store", plain=[MAY])
    backup = store_of("backup")
    restored_store = store_of("rebuilt")
    for row in (*poll_rows, poll_rows[0]):
        store.append(frame(spark, schema, [row]))
    maintenance.compact(store)
    maintenance.back_up_incremental(store, backup)
    maintenance.restore_missing_files(restored_store, backup)
    assert count_rows_by_value(restored_store.results(schema)) == Counter(
        [*poll_rows, (*poll_rows[0][:7], None, None)]
    )


def test_incremental_backup_copies_only_missing_and_corrupt_files(store_of, tmp_path):
    store = store_of("store", new=[MAY], intact=[MAY, JUNE], damaged=[f"{MAY},3"])
    backup = store_of("backup", lost=[JULY], intact=[JUNE, MAY], damaged=[f"{MAY},8"])
    store_files, backup_files = (
        read_file_contents(tmp_path / name) for name in ("store", "backup")
    )
    expected_actions = {
        "new": "copied",
        "intact": "skipped",
        "damaged": "replaced",
        "lost": "kept",
    }
    report_df = maintenance.back_up_incremental(store, backup)
    assert {
        name[:-4]: action
        for name, action in count_rows_by_value(report_df, "file_name", "action")
    } == expected_actions
    copied_files = {name: store_files[name] for name in ("new.csv", "damaged.csv")}
    assert read_file_contents(tmp_path / "backup") == backup_files | copied_files
    assert set(
        count_rows_by_value(
            maintenance.back_up_incremental(store, backup), "rows_copied"
        )
    ) == {(0,)}


def test_recovery_drill_compares_live_and_backup_chart_points(spark, data_dir):
    live_sql = load_expected_sql("chart_series_export")
    expected_sql = f"""
        SELECT station_id, year,
               count(if(abs(a.value - b.value) <= 1e-9, 1, NULL))::INTEGER AS same_points,
               count(if(abs(a.value - b.value) > 1e-9, 1, NULL))::INTEGER AS changed_points,
               count_if(b.value IS NULL)::INTEGER AS lost_points,
               count_if(a.value IS NULL)::INTEGER AS extra_points,
               max(abs(a.value - b.value)) AS max_difference,
               CASE count(*) WHEN lost_points THEN 'lost' WHEN extra_points THEN 'extra'
                             WHEN same_points THEN 'same' ELSE 'differs' END AS status
        FROM ({live_sql}) a FULL JOIN ({live_sql.replace("stored_months", "backup_months")}) b
        USING (station_id, year, year_month, metric)
        GROUP BY station_id, year
    """
    assert_same_rows(
        recovery_drill(spark, data_dir).toArrow(), run_sql(expected_sql, data_dir)
    )
