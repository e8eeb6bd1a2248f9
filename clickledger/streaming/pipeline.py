"""End-to-end streaming pipeline: event messages, aggregations, keyed updates and serving tables."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.operators.keyed import union_by_name
from clickledger.schemas import RESULTS, ResultSpec
from clickledger.serving.topics import TOPICS
from clickledger.serving.versions import latest_versions
from clickledger.sources.kafka import Broker
from clickledger.streaming.aggregations import aggregation_stages, summarize, update_log
from clickledger.streaming.ingest import (
    serving_table,
    start_forwarding,
    start_serving_ingest,
)
from clickledger.streaming.runtime import Deployment, run_stages


def run_pipeline(
    messages: DataFrame,
    deployment: Deployment,
    results: Sequence[ResultSpec] = RESULTS,
    forward_to: Broker | None = None,
    topics: Mapping[str, str] = TOPICS,
) -> None:
    """Process event messages into the serving tables of ``results`` until all stages terminate.

    If ``forward_to`` is given, keyed updates are also published to their ``topics`` on that broker.
    Missing values stay null in the serving tables to distinguish them from a product named "null".
    """

    def start_consumers() -> Iterator[StreamingQuery]:
        for result in results:
            updates = update_log(messages.sparkSession, deployment, result).stream()
            yield start_serving_ingest(
                updates, deployment, result, fill_defaults=False, offsets_repeat=False
            ).query
            if forward_to:
                topic = topics.get(result.name)
                yield start_forwarding(updates, deployment, result, forward_to, topic)

    run_stages(
        deployment,
        *aggregation_stages(messages, deployment, results),
        start_consumers()
    )


def serving_summary(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the key count and measure total of each serving table.

    Once ingestion has caught up, these match the corresponding result table.
    """

    def read_latest_versions(result: ResultSpec) -> DataFrame:
        return latest_versions(serving_table(spark, deployment, result).read(), result)

    return union_by_name(
        *(summarize(read_latest_versions(result), result) for result in RESULTS)
    )
