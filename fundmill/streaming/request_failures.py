"""Monitor the history download with hourly request failure metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill import schemas
from fundmill.functions.dates import utc_date, utc_hour
from fundmill.jobs.outputs import Outputs
from fundmill.streaming.stream import Stream, checkpointed_writer, read_inbox

HOURLY_KEY = ("dt", "hour_start", "request_kind")


def _to_response_counts(responses_df: DataFrame) -> DataFrame:
    """Map each response to a count of 1, keyed by hour, request kind and, for failures, code."""
    return responses_df.select(
        utc_date("landed_at").alias("dt"),
        utc_hour("landed_at").alias("hour_start"),
        "request_kind",
        F.expr("IF(error_code != 0, code, NULL) AS failed_code"),
        F.expr("1L AS responses"),
    )


def _sum_response_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*HOURLY_KEY, "failed_code").agg(
        F.expr("sum(responses) AS responses")
    )


def _aggregate_by_hour(tallies: DataFrame) -> DataFrame:
    hourly_df = tallies.groupBy(*HOURLY_KEY).agg(
        F.expr("sum(responses) AS responses"),
        F.expr("sum(IF(failed_code IS NULL, 0, responses)) AS failures"),
        F.expr("count(failed_code) AS failed_codes"),
    )
    return hourly_df.selectExpr("*", "failures / responses AS failure_rate")


def request_failures_stream(inbox: str, outputs: Outputs) -> Stream:
    """Maintain exact counts of responses, failures and distinct failed codes per UTC hour and request kind.

    The counts are stored with the ID of the last merged batch, so a retried batch is not counted
    twice. No watermark is needed, and late responses are never dropped.
    """
    stream_df = _to_response_counts(
        read_inbox(outputs.spark, inbox, schemas.SERIES_RESPONSES)
    )
    counts_table = outputs.daily_table("request_tallies", order=())
    hourly_table = outputs.daily_table(
        "request_failures", schemas.schema_ddl(_aggregate_by_hour(stream_df)), order=()
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = counts_table.periods_of(batch_df)
        if counts_table.notes().get("batch") != batch_id:
            counts_table.merge(
                batch_df, _sum_response_counts, affected_days, notes={"batch": batch_id}
            )
        hourly_table.replace_periods(
            _aggregate_by_hour(counts_table.read_periods(affected_days)), affected_days
        )

    writer = checkpointed_writer(stream_df, outputs, "request_failures").foreachBatch(
        merge_batch
    )
    return Stream(writer, lambda: hourly_table.read().drop("dt"))
