"""Archive raw messages beyond the topic's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.times import day_of
from isotherm.operators.messages import payload_bytes
from isotherm.operators.offsets import get_end_offsets
from isotherm.sources.parts import PartTable
from isotherm.sources.progress import ProgressFile
from isotherm.streaming.service import Service, batch_label


class TopicArchiver(Service):
    """Write each raw message exactly once to a directory that can be replayed as a topic.

    The stream discovers partitions automatically and reads new ones from their earliest offset.
    Progress is stored under ``location``, where ``offsets.json`` tells a retention policy which
    messages are safe to expire.
    """

    def __init__(self, spark: SparkSession, location: str, archive: str | None = None):
        super().__init__(spark, location)
        self.progress = ProgressFile(spark, f"{location}/offsets.json")
        self.archive = PartTable(
            spark, archive or f"{location}/archive", schemas.MESSAGE_LOG_SCHEMA
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        self.archive.append(batch, label)
        archived_df = self.archive.read([self.archive.find_part(label)])
        self.progress.advance(dict(get_end_offsets(archived_df).collect()))

    def result(self) -> DataFrame:
        """Return counts, offset ranges, sizes and checksums per partition and append date."""
        day = day_of(F.col("appended_at")).alias("day")
        return (
            self.archive.read()
            .groupBy("partition_id", day)
            .agg(
                F.count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count_if(F.col("payload").isNull()).alias("null_payloads"),
                F.sum(payload_bytes()).alias("payload_bytes"),
                F.sum(F.coalesce(F.crc32("payload"), F.lit(0))).alias("checksum"),
            )
        )
