"""The measurement archive, partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm import files, schemas
from isotherm.operators.readings import with_calendar_keys
from isotherm.sources.tables import create_empty_df

_ARCHIVE_SCHEMA = f"reading_id bigint, {schemas.MEASUREMENTS_SCHEMA}"


class YearArchive:
    """Parquet files under ``load=N/year=Y``; each year is read from the latest load containing it.

    A load commits all its years atomically and leaves other years' files untouched. Readings
    with a null timestamp go to Spark's default partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, columns: str = _ARCHIVE_SCHEMA
    ):
        self.spark = spark
        self.location = location
        self._columns = StructType.fromDDL(columns).names
        self._schema = f"{columns}, year int, year_month string, load int"

    def write_years(self, df: DataFrame) -> int:
        """Replace the year partitions present in ``df`` without a shuffle; return the load ID."""
        load_dirs = files.glob(self.spark, f"{self.location}/load=*")
        load_id = int(load_dirs[-1].rpartition("=")[2]) + 1 if load_dirs else 1
        with files.staged(
            self.spark, f"{self.location}/load={load_id:06d}"
        ) as staging_dir:
            with_calendar_keys(df.select(self._columns)).write.partitionBy(
                "year"
            ).parquet(staging_dir)
        return load_id

    def year_folders(self) -> list[str]:
        """Return the latest partition directory for each year."""
        dirs_oldest_first = files.glob(self.spark, f"{self.location}/load=*/year=*")
        return list(
            {path.rpartition("/")[2]: path for path in dirs_oldest_first}.values()
        )

    def read(self) -> DataFrame:
        """Read all rows. Filters on ``year`` benefit from partition pruning."""
        return self.read_with_loads().drop("load")

    def read_with_loads(self) -> DataFrame:
        """Read all rows, with a ``load`` column identifying the load that wrote each one."""
        empty_df = create_empty_df(self.spark, self._schema)
        partition_dirs = self.year_folders()
        if not partition_dirs:
            return empty_df
        reader = self.spark.read.schema(self._schema).option("basePath", self.location)
        return reader.parquet(*partition_dirs).select(empty_df.columns)
