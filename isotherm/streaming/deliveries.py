"""Streaming producer that publishes CSV deliveries to a topic."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs.ingest import publish_deliveries
from isotherm.sources.csv_files import number_lines
from isotherm.sources.topic import Topic
from isotherm.streaming.service import Service, batch_label


class DeliveryPublisher(Service):
    """Publish the measurements from each wide-format CSV file in a landing directory.

    Consumes the stream from :func:`isotherm.sources.csv_files.watch_folder`. Files must be added by
    an atomic rename and have unique names. Services that share a topic each need a distinct ``name``.
    """

    def __init__(
        self, spark: SparkSession, location: str, topic: Topic, name: str = "deliveries"
    ):
        super().__init__(spark, location)
        self.topic = topic
        self.name = name

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        publish_deliveries(
            number_lines(batch), self.topic, f"{self.name}-{batch_label(batch_id)}"
        )
