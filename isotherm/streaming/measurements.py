"""Streaming services that maintain tables derived from the topic's measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.numbers import normalize_negative_zero
from isotherm.functions.times import month_of
from isotherm.operators import messages
from isotherm.operators.histogram import build_histogram
from isotherm.operators.readings import filter_plausible_readings
from isotherm.operators.skew import join_facts
from isotherm.operators.statistics import summarize_months
from isotherm.sources.histograms import HistogramTable
from isotherm.sources.parts import PartTable, UpsertTable
from isotherm.streaming.service import Service, batch_label
from isotherm.workspace import cached


class QuarantiningService(Service):
    """Process valid messages and quarantine invalid ones in the same batch."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.quarantine = PartTable(
            spark, f"{location}/quarantine", schemas.REJECTED_MESSAGES_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return each message's measurement, or the full message in ``rejected`` if it is invalid.

        With ``rejected`` as a grouping key, one aggregation handles both valid and invalid
        messages, so they are decoded only once.
        """
        validated_df = messages.validate_messages(stream)
        rejected_struct = F.when(
            F.col("reason").isNotNull(),
            F.struct(*messages.rejected(validated_df).columns),
        )
        return validated_df.select(
            *schemas.MEASUREMENT_COLUMNS, rejected_struct.alias("rejected")
        )

    def set_rejected_aside(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine the rejected messages in a cached batch and return the valid rows."""
        is_valid = F.col("rejected").isNull()
        self.quarantine.append_any(
            df.filter(~is_valid).select("rejected.*"), batch_label(batch_id)
        )
        return df.filter(is_valid).drop("rejected")


class LiveStatistics(QuarantiningService):
    """Maintain one row of exact, up-to-date statistics per station and month.

    State is a histogram table with one row per temperature, so a month may have any number of
    distinct values. Each batch adds its counts, and only the affected months are recomputed.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._counts = HistogramTable(spark, f"{location}/histograms")
        self._table = UpsertTable(
            spark,
            f"{location}/statistics",
            schemas.COUNTED_MONTHLY_RESULT_SCHEMA,
            schemas.STORE_KEY,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        keyed_df = batch.withColumn("month", month_of(F.col("measured_at")))
        with cached(
            build_histogram(keyed_df, [*schemas.STATION_MONTH_KEY, "rejected"])
        ) as histogram_df:
            self._counts.add(self.set_rejected_aside(histogram_df, batch_id), label)
        changed_df = self._counts.changed_by(label, schemas.STATION_MONTH_KEY)
        self._table.upsert(summarize_months(changed_df), batch_id)

    def result(self) -> DataFrame:
        """Return the statistics as of the last batch."""
        return self._table.read()


class Deduplicator(QuarantiningService):
    """Append each distinct measurement once, with no time limit on deduplication.

    Uses an aggregation instead of ``dropDuplicates``, which would shuffle every copy of a heavily
    duplicated message to a single task. ``current_timestamp`` is the batch timestamp, so a
    measurement is new if and only if its first-seen and last-seen times are equal.
    """

    stateful = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = PartTable(
            spark, f"{location}/measurements", schemas.MEASUREMENTS_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        validated_df = super().transform(stream)
        temperature = normalize_negative_zero(F.col("temperature"))
        return (
            validated_df.withColumns(
                {"temperature": temperature, "seen": F.current_timestamp()}
            )
            .groupBy(*schemas.MEASUREMENT_COLUMNS, "rejected")
            .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = self.set_rejected_aside(batch, batch_id)
        self._table.append_any(
            valid_df.filter("is_new").drop("is_new"), batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        """Return the deduplicated measurements."""
        return self._table.read()


class LatestReadings(Service):
    """Track the latest measurement per station. Replaying older data never overwrites it."""

    stateful = True

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{schemas.MEASUREMENTS_SCHEMA}, partition_id bigint, msg_offset bigint, messages bigint"
        self._table = UpsertTable(spark, f"{location}/latest", schema, ["station_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        sort_key = F.struct(
            "measured_at", "appended_at", "partition_id", "msg_offset", "temperature"
        )
        return (
            messages.decode_valid_messages(stream)
            .groupBy("station_id")
            .agg(F.max(sort_key).alias("latest"), F.count("*").alias("messages"))
            .select("station_id", "latest.*", "messages")
            .drop("appended_at")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return one row per station, as of the last batch."""
        return self._table.read()


class RecordAlerts(Service):
    """Alert on measurements outside the historical range for their station and calendar month."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._limits = PartTable(
            spark,
            f"{location}/limits",
            "station_id bigint, month_of_year int, low float, high float",
        )
        self._alerts = PartTable(
            spark,
            f"{location}/alerts",
            f"partition_id bigint, msg_offset bigint, {schemas.MEASUREMENTS_SCHEMA}, "
            "kind string, archive_record float",
        )

    def learn_limits(self, readings_df: DataFrame, min_readings: int = 30) -> None:
        """Store historical min/max thresholds for later batches, where there are enough readings."""
        self._limits.rewrite(
            filter_plausible_readings(readings_df)
            .groupBy("station_id", F.month("month").alias("month_of_year"))
            .agg(
                F.min("temperature").alias("low"),
                F.max("temperature").alias("high"),
                F.count("*").alias("readings"),
            )
            .filter(F.col("readings") >= min_readings)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return messages.decode_valid_messages(stream).select(
            "partition_id", "msg_offset", *schemas.MEASUREMENT_COLUMNS
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = ["station_id", "month_of_year"]
        is_record_high = F.col("temperature") > F.col("high")
        alerts_df = (
            batch.withColumn("month_of_year", F.month("measured_at"))
            .transform(join_facts, self._limits.read(), join_keys, stored=True)
            .filter(is_record_high | (F.col("temperature") < F.col("low")))
            .select(
                *batch.columns,
                F.when(is_record_high, "high").otherwise("low").alias("kind"),
                F.when(is_record_high, F.col("high"))
                .otherwise(F.col("low"))
                .alias("archive_record"),
            )
        )
        self._alerts.append(alerts_df, batch_label(batch_id))

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()
