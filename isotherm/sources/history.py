"""Historical state partitioned by year, so an update reads only the years it affects."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm import files
from isotherm.operators.skew import semi_join_with_pushdown
from isotherm.sources.parts import PartTable

_YEAR_PARTITION_COLUMN = "of_year"


class HistoryTable(PartTable):
    """A table whose parts are partitioned by year and sorted by ``station_id`` and ``month``."""

    def years_of(self, label: str) -> list[int]:
        """Return the years for which a part has a partition."""
        partition_dirs = files.glob(
            self.spark, f"{self.find_part(label)}/{_YEAR_PARTITION_COLUMN}=*"
        )
        return [int(path.rpartition("=")[2]) for path in partition_dirs]

    def matching(self, keys_df: DataFrame, years: Iterable[int]) -> DataFrame:
        """Semi-join the table with ``keys_df``, scanning only the partitions for ``years``."""
        partition_dirs = files.glob(
            self.spark,
            f"{self._current()}/[!_.]*/{_YEAR_PARTITION_COLUMN}={files.glob_alternation(years)}",
        )
        return semi_join_with_pushdown(self.read(partition_dirs), keys_df)

    def _write(self, df: DataFrame, folder: str) -> None:
        rebalanced_df = df.withColumn(_YEAR_PARTITION_COLUMN, F.year("month")).hint(
            "rebalance", _YEAR_PARTITION_COLUMN
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            _YEAR_PARTITION_COLUMN, "station_id", "month"
        )
        sorted_df.write.partitionBy(_YEAR_PARTITION_COLUMN).parquet(folder)
