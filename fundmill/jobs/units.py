"""Jobs that maintain the histories of units outstanding and net asset value."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.jobs.outputs import Outputs
from fundmill.operators.ordering import salted_sort
from fundmill.plans import units
from fundmill.schemas import BAR_KEY
from fundmill.sources.text_outputs import write_code_lists
from fundmill.workspace import checkpoint, run_concurrently


def build_history(
    responses: DataFrame,
    kind: str,
    start: date,
    end: date,
    outputs: Outputs,
    codes: Collection[str] = (),
) -> DataFrame:
    """Store the history for `kind` sorted by fund and day, and write a list of any failed codes.

    If `codes` is given (e.g. `510050.OF`), responses are filtered to those codes.
    """
    if codes:
        responses = responses.where(F.col("code").isin(list(codes)))
    history, rejected, failed_codes = units.history(
        responses, kind, start, end, staged=True
    )
    name = f"{kind}_history-{start}-{end}"
    failed = failed_codes.withColumn("list_name", F.lit(name))

    def store_history() -> DataFrame:
        sorted_history = checkpoint(salted_sort(history, BAR_KEY))
        outputs.table(name).replace(sorted_history)
        return sorted_history

    return run_concurrently(
        outputs.spark,
        store_history,
        lambda: write_code_lists(failed, outputs.path(f"failed_codes/{name}")),
        lambda: outputs.set_aside(name, rejected),
    )[0]


def write_retry_lists(responses: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the codes to retry as one JSON array per request kind and date range."""
    requests = outputs.report("requests_to_retry").replace(
        units.requests_to_retry(responses)
    )
    list_name = F.concat_ws("-", "request_kind", "start_dt", "end_dt")
    write_code_lists(
        requests.withColumn("list_name", list_name), outputs.path("codes_to_retry")
    )
    return requests


def merge_responses(responses: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert responses into the stored current values. The merge is idempotent and order-independent."""
    table = outputs.monthly_table("units_nav")
    table.merge(units.extract_versioned_values(responses), units.fold_answers)
    return units.unwrap_values(table.read())
