"""The message topic as a stream: Kafka in production, stored records in folders offline.

Both sources give the same columns (``key, value, topic, partition, offset, timestamp``) and
start from the earliest record, so every stream job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.tables import TOPIC_DDL

#: Records that one micro-batch takes from the topic.
MAX_OFFSETS = 5_000_000


def kafka_options(
    brokers: str,
    topic: str,
    *,
    username: str | None = None,
    password: str | None = None,
    truststore_location: str | None = None,
    truststore_password: str | None = None,
    max_offsets_per_trigger: int | None = MAX_OFFSETS,
) -> dict[str, str]:
    """Options of the Kafka source: SASL_SSL with SCRAM-SHA-512 when credentials are given.

    Reading starts at the earliest offset and tolerates offsets that expired; the stream's
    checkpoint then decides where a restart resumes.  A micro-batch takes at most
    ``max_offsets_per_trigger`` records, so the first one does not hold the whole topic; None takes all there are.
    """
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if username is not None:
        jaas = (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{username}" password="{password}";'
        )
        options.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "SCRAM-SHA-512",
                "kafka.sasl.jaas.config": jaas,
            }
        )
    if truststore_location is not None:
        options["kafka.ssl.truststore.location"] = truststore_location
        if truststore_password is not None:
            options["kafka.ssl.truststore.password"] = truststore_password
    return options


def kafka_stream(spark: SparkSession, options: dict[str, str], min_partitions: int | None = None) -> DataFrame:
    """The topic read live from Kafka (needs the Kafka connector on the classpath).

    ``min_partitions`` splits large offset ranges of hot topic partitions over more tasks.
    """
    reader = spark.readStream.format("kafka").options(**options)
    if min_partitions is not None:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def stored_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stored topic records as a stream: the Parquet files of ``folder`` matching the pattern.

    New files dropped into the folder are picked up by later micro-batches.  With
    ``min_partitions`` every micro-batch is spread round-robin over that many tasks before
    parsing, as Kafka's ``minPartitions`` does for a live topic.
    """
    reader = spark.readStream.schema(TOPIC_DDL).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.repartition(min_partitions) if min_partitions else stream
