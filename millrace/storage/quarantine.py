"""A quarantine (dead-letter) table whose events can be repaired and replayed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    struct,
    translate,
    when,
)

from millrace.operators.decoding import filter_accepted
from millrace.schemas import REJECTED_EVENT_SCHEMA
from millrace.storage.folders import Sink
from millrace.storage.tables import Partitioning, Table

Decoder = Callable[..., DataFrame]


class QuarantineTable(Table):
    """Stores rejected events with their raw payloads. Can be used as the quarantine sink of any job."""

    def __init__(self, spark: SparkSession, name: str):
        partitioning = Partitioning(
            "state", "STRING", "if(reason IS NULL, 'recovered', 'waiting')"
        )
        super().__init__(spark, name, REJECTED_EVENT_SCHEMA, partitioning)

    def replay(
        self, repair: Callable[[Column], Column], decoder: Decoder, target: Sink
    ) -> None:
        """Apply `repair` to each payload and move the events that `decoder` then accepts to `target`.

        A single rewrite moves the repaired events to the `recovered` partition. They are then appended to `target`
        under that rewrite's load ID and dropped. An interrupted replay is completed by the next one, even if it
        uses a different repair function.
        """

        def apply_repair(events_df: DataFrame) -> DataFrame:
            return events_df.withColumn(
                "payload", repair(col("payload")).cast("binary")
            )

        def repair_and_validate(events_df: DataFrame) -> DataFrame:
            repaired_df = apply_repair(
                events_df.withColumn("rejected", struct("payload", "reason"))
            ).drop("reason")
            validated_df = decoder(
                repaired_df.withColumn("repaired", col("payload")),
                keep=["rejected", "repaired"],
            )
            return validated_df.withColumns(
                {
                    "payload": expr("if(reason IS NULL, repaired, rejected.payload)"),
                    "reason": expr("if(reason IS NULL, NULL, rejected.reason)"),
                }
            )

        waiting_parts = self.parts_in({"waiting"})
        if not filter_accepted(
            decoder(apply_repair(self.read(waiting_parts).drop("reason")))
        ).isEmpty():
            self.rewrite(waiting_parts, repair_and_validate)
        for part in self.parts_in({"recovered"}):
            target.append(
                filter_accepted(decoder(self.read([part]).drop("reason"))), part.load_id
            )
            self.drop_parts([part])


def repair_common_faults(payload: Column) -> Column:
    """Replace invalid UTF-8, unwrap an event sent as an array, and requote one that has only single quotes."""
    text = make_valid_utf8(payload.cast("string"))
    text = when(
        text.startswith("[") & text.endswith("]"), text.substr(lit(2), length(text) - 2)
    ).otherwise(text)
    return when(text.contains('"'), text).otherwise(translate(text, "'", '"'))
