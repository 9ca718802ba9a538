"""Reject rates and reasons for the ingestion jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.functions.text import literal
from millrace.functions.times import utc_date
from millrace.operators.frames import aggregate, with_columns, union_all


def compute_daily_reject_rates(validated_streams: Mapping[str, DataFrame]) -> DataFrame:
    """Return reject counts per stream, ingestion day and reason, with their fraction of the stream's rows that day.

    `validated_streams` maps each stream name to the output of the `check_*` decoder that its job uses.
    """
    validation_results_df = union_all(
        df.selectExpr(
            f"{literal(name)} AS stream_name",
            f"{utc_date('unix_millis(ingest_ts)')} AS ingest_day",
            "reason",
        )
        for name, df in validated_streams.items()
    )
    counts_df = aggregate(
        validation_results_df,
        ["stream_name", "ingest_day", "reason"],
        reject_count="count(*)",
    )
    reject_rate_expr = (
        "reject_count / sum(reject_count) OVER (PARTITION BY stream_name, ingest_day)"
    )
    return with_columns(counts_df, reject_share=reject_rate_expr).filter(
        "reason IS NOT NULL"
    )
