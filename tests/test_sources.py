"""Tests for tables, archives, progress files, CSV directories and temporary storage."""

import gzip
import json
import os
from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from isotherm import schemas, workspace
from isotherm.sources.archive import YearArchive
from isotherm.sources.csv_files import write_delivery_files, read_lines
from isotherm.sources.histograms import HistogramTable
from isotherm.sources.parts import PartTable, UpsertTable
from isotherm.sources.progress import ProgressFile
from isotherm.sources.tables import export_csv
from tests.helpers import count_rows_by_value, read_file_contents, frame


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PartTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(3))
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "bad row").isNull()
    )
    for write in (table.append, table.rewrite):
        with pytest.raises(Exception, match="bad row"):
            write(failing_df)
    assert count_rows_by_value(table.read()) == count_rows_by_value(spark.range(3))


def test_labelled_append_stays_idempotent_after_rewrite(spark, tmp_path):
    table = PartTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    snapshot_df = table.read()
    table.rewrite(table.read().withColumn("id", F.col("id") + 10))
    table.append(spark.range(2), "first")
    table.append(spark.range(1), "second")
    assert count_rows_by_value(table.read()) == Counter([(10,), (11,), (0,)])
    assert count_rows_by_value(snapshot_df) == Counter([(0,), (1,)])
    assert [Path(path).name for path in table.superseded()] == ["first"]


def test_upserts_update_and_delete_rows_across_compaction(spark, tmp_path):
    def make_df(*pairs):
        return frame(spark, "key int, value string", pairs)

    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], fold_after=2
    )
    table.upsert(make_df((1, "a"), (2, "a"), (3, "a"), (4, "a")), 0)
    table.upsert(make_df((1, "b"), (3, None)), 1, remove=make_df((1, ""), (2, "")))
    table.upsert(make_df((4, "c")), 2)
    table.upsert(make_df((1, "replayed")), 1)
    assert count_rows_by_value(table.read()) == Counter([(1, "b"), (3, None), (4, "c")])


def test_histogram_counts_accumulate_across_compaction(spark, tmp_path):
    may, june = date(2004, 5, 1), date(2004, 6, 1)
    batches = {"a": [(1, may, 1.5, 2), (2, may, 1.5, 1)], "b": [(1, june, 3.0, 1)]}
    batches["c"] = [(1, may, 1.5, 3)]
    table = HistogramTable(spark, str(tmp_path), fold_after=2)
    for label in "abcc":
        table.add(frame(spark, schemas.HISTOGRAM_SCHEMA, batches[label]), label)
    assert set(count_rows_by_value(table.changed_by("c", ["station_id", "month"]))) == {
        (1, may, 1.5, 5)
    }
    assert set(
        count_rows_by_value(table.changed_by("c", ["station_id", "year"]), "month")
    ) == {(may,), (june,)}


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [None, *map("".join, product(["", *'a,"\\\n\r #\0é'], repeat=3))]
    df = frame(spark, "first string, last string", [(text, text) for text in texts])
    assert count_rows_by_value(
        export_csv(df, str(tmp_path / "export"))
    ) == count_rows_by_value(df)


def test_overwriting_one_archive_year_leaves_other_years_unchanged(spark, tmp_path):
    def make_readings_df(*pairs):
        rows = [(reading_id, 164, time, 1.0) for reading_id, time in pairs]
        return frame(spark, f"reading_id bigint, {schemas.MEASUREMENTS_SCHEMA}", rows)

    archive = YearArchive(spark, str(tmp_path))
    archive.write_years(
        make_readings_df(
            (1, datetime(2003, 12, 31)), (2, datetime(2004, 1, 1)), (3, None)
        )
    )
    files_before = read_file_contents(tmp_path)
    archive.write_years(make_readings_df((4, datetime(2004, 2, 2))))

    assert count_rows_by_value(archive.read(), "reading_id", "year") == Counter(
        [(1, 2003), (4, 2004), (3, None)]
    )
    assert files_before.items() <= read_file_contents(tmp_path).items()
    assert len(archive.year_folders()) == 3


def test_progress_offsets_are_monotonic_and_existing_entries_are_preserved(
    spark, tmp_path
):
    path = tmp_path / "offsets.json"
    progress = ProgressFile(spark, str(path))
    assert progress.read() == {}
    path.write_text('{"wind": {"0": 1}, "temperature": {"0": 120, "3": 77}}')
    progress.advance({0: 5, 1: 2**40})
    expected = {"wind": {"0": 1}, "temperature": {"0": 120, "1": 2**40, "3": 77}}
    assert json.loads(path.read_text()) == expected
    assert list(tmp_path.iterdir()) == [path]


def test_progress_file_is_replaced_atomically(spark, tmp_path):
    progress = ProgressFile(spark, str(tmp_path / "offsets.json"))
    progress.advance({0: 1})
    with open(progress.location) as reader:
        progress.advance({0: 2})
        assert json.load(reader) == {"temperature": {"0": 1}}


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "large.csv").write_text(
        "".join(f"{n}\r\n" for n in range(1, 2001)), newline=""
    )
    (tmp_path / "earlier.csv.gz").write_bytes(gzip.compress(b"1\n2\n3"))
    os.utime(tmp_path / "earlier.csv.gz", (0, 0))

    lines = read_lines(spark, str(tmp_path)).orderBy("file_id", "line_no").collect()
    assert [line.line_no for line in lines] == [1, 2, 3, *range(1, 2001)]
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_large_delivery_is_written_as_single_file(spark, tmp_path):
    lines = [(5, line_no, str(line_no)) for line_no in range(1, 70_001)] + [
        (6, 2, "no header")
    ]
    write_delivery_files(
        frame(spark, schemas.TABLE_SCHEMAS["csv_lines"], lines), str(tmp_path)
    )
    assert read_file_contents(tmp_path) == {
        "5.csv": b"".join(b"%d\n" % n for n in range(1, 70_001))
    }


def test_interim_tables_are_deleted_on_context_exit(spark):
    with workspace.interim_tables(spark) as store:
        path = Path(urlsplit(store(spark.range(3)).inputFiles()[0]).path)
        assert path.exists()
    assert not path.parent.exists()


def test_materialize_writes_reliable_checkpoint(spark):
    workspace.materialize(spark.range(3))
    checkpoint_dir = Path(urlsplit(workspace.get_checkpoint_dir(spark)).path)
    assert list(checkpoint_dir.rglob("rdd-*/part-*"))


def test_scratch_dir_is_created_under_configured_checkpoint_dir(
    spark, configure, tmp_path
):
    workspace.get_checkpoint_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(workspace.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert Path(urlsplit(workspace.create_scratch_dir(spark)).path).parent == tmp_path


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
