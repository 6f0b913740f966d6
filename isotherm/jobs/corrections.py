"""Incremental monthly statistics in which redelivered files overwrite earlier measurements."""

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.operators import deliveries
from isotherm.sources.history import HistoryTable
from isotherm.sources.parts import PartTable, UpsertTable
from isotherm.workspace import materialize


class CorrectedStore:
    """Stores measurements by station and timestamp, their monthly statistics, and loaded file IDs.

    ``file_id_type`` is the SQL type of the ``file_id`` column in the input lines.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_id_type: str = "string"
    ):
        delivery_fields = (
            f"file_id {file_id_type}, line_no bigint, column_no int, temperature float"
        )
        self._deliveries = HistoryTable(
            spark,
            f"{location}/measurements",
            f"station_id bigint, measured_at timestamp_ntz, last struct<{delivery_fields}>, "
            "lowest float, highest float, month date",
        )
        self._statistics = UpsertTable(
            spark,
            f"{location}/statistics",
            f"{schemas.KEY_FIELDS}, readings bigint, corrected bigint, {schemas.STATISTIC_FIELDS}",
            schemas.STORE_KEY,
        )
        self._loaded = PartTable(
            spark, f"{location}/loaded_files", f"file_id {file_id_type}"
        )

    def load(self, lines_df: DataFrame) -> None:
        """Upsert measurements from new files and recompute only the affected months.

        Files are marked as loaded in the final step, so an interrupted load is retried on the next
        call. This is safe because the merge is idempotent.
        """
        num_loads = len(self._deliveries.live_parts())
        if num_loads and not self._statistics.has_update(num_loads):
            self._recompute_months_of(num_loads)
        new_files_df = materialize(
            deliveries.parse_headers(lines_df).join(
                self._loaded.read(), "file_id", "left_anti"
            )
        )
        if new_files_df.isEmpty():
            return
        candidates_df = deliveries.to_correction_candidates(
            deliveries.measurements(lines_df, new_files_df)
        )
        self._deliveries.append(
            deliveries.standing(candidates_df), f"load-{num_loads + 1}"
        )
        self._recompute_months_of(num_loads + 1)
        self._loaded.append(new_files_df.select("file_id"))

    def measurements(self) -> DataFrame:
        """Return the latest measurement per station and timestamp, with its source file, line and column."""
        latest_df = deliveries.standing(self._deliveries.read())
        return latest_df.select("station_id", "measured_at", "last.*")

    def statistics(self) -> DataFrame:
        """Return the statistics, with one row per station and month."""
        return self._statistics.read()

    def _recompute_months_of(self, load_id: int) -> None:
        affected_df = self._deliveries.read(
            [self._deliveries.find_part(f"load-{load_id}")]
        )
        if load_id > 1:
            station_months_df = affected_df.select(*schemas.STATION_MONTH_KEY)
            years = self._deliveries.years_of(f"load-{load_id}")
            affected_df = deliveries.standing(
                self._deliveries.matching(station_months_df, years)
            )
        self._statistics.upsert(
            deliveries.compute_corrected_statistics(affected_df), load_id
        )
