"""Structured Streaming versions of the review ingest and review latency.

Both jobs check and trim the rows of each micro-batch and store them under
``<out>/updates/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
restart rewrites the same folder instead of adding rows; with the checkpoint
that tracks consumed input files, a restart neither loses nor repeats input.
No state is kept between batches. Readers choose the latest version of every
page and review, as the batch jobs do, so input may arrive in any order.

* :func:`start_review_ingest` - API responses as they arrive -> flat review
  rows. Failed and unparsable responses go to a quarantine file sink.
* :func:`start_review_latency` - review rows as they arrive (PR list static)
  -> per PR: distinct reviews and hours to the latest submitted review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mergewise.plans import crawl
from mergewise.sources import responses as R
from mergewise.sources.schemas import API_RESPONSES, PR_REVIEWS
from mergewise.sources.storage import exists, read_stream_parquet

REVIEW_COLUMNS = ["repo", "pr_number", "id", "submitted_at"]


def _batch_writer(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    return write


def _stored(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Rows of all micro-batches so far; none before the first one."""
    if not exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/updates").select(schema.names)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_review_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two queries (usable pages, quarantine) on the Parquet table at ``source``."""
    checked = R.parsed(read_stream_parquet(spark, source, API_RESPONSES))
    pages = checked.filter(F.col("reason").isNull() & F.col("endpoint").isin("pulls", "reviews"))
    stored = pages.select(API_RESPONSES.names).writeStream.foreachBatch(_batch_writer(f"{out}/pages"))
    bad = checked.filter(F.col("reason").isin("http_status", "bad_json")).drop("items")
    aside = bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
    return [
        _trigger(stored.option("checkpointLocation", f"{checkpoint}/pages"), available_now).start(),
        _trigger(aside.option("checkpointLocation", f"{checkpoint}/quarantine"), available_now).start(),
    ]


def streamed_reviews(spark: SparkSession, out: str) -> DataFrame:
    """The flat review table as of the last processed micro-batch."""
    return R.pr_reviews_from_responses(_stored(spark, f"{out}/pages", API_RESPONSES))


def start_review_latency(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store the ids and times of reviews as they arrive."""
    stream = read_stream_parquet(spark, source, PR_REVIEWS).select(REVIEW_COLUMNS)
    writer = stream.writeStream.foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def streamed_latency(spark: SparkSession, out: str, pr_list: DataFrame) -> DataFrame:
    """Hours from creation to the latest review for every PR of ``pr_list``."""
    schema = StructType([PR_REVIEWS[c] for c in REVIEW_COLUMNS])
    return crawl.last_review_hours(pr_list, _stored(spark, out, schema))


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
