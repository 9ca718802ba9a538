"""Format and redact text spans. A span has a `kind` and code point offsets `start` and `end` (exclusive)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.text import literal
from millrace.llm.corpus import ROW_KEY, join_on_row_key, merge_spans
from millrace.operators.frames import with_columns


def format_spans_sql(spans: str) -> str:
    """Return a SQL expression that formats spans as comma-separated `kind:start:end` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def summarise_spans(report: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span count for each of `kinds`, a digest of its base spans, and all spans as text."""
    return with_columns(report, base="filter(spans, span -> span.is_base)").selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = {literal(kind)})) AS BIGINT) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def redact(docs: DataFrame, report: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return all documents, replacing each contiguous range covered by the report's `spans` with `mask`.

    `masked_spans` lists those ranges as offsets into the original text, and is null for unchanged text.
    """
    merged_spans = report.filter("size(spans) > 0").selectExpr(
        *ROW_KEY, f"{merge_spans('spans')} AS masked_spans"
    )
    unmasked_segments = """zip_with(
        concat(array(0), masked_spans.end), concat(masked_spans.start, array(length(text))),
        (_from, _until) -> substring(text, _from + 1, _until - _from))"""
    redacted_text = f"if(masked_spans IS NULL, text, array_join({unmasked_segments}, {literal(mask)}))"
    return with_columns(
        join_on_row_key(docs, merged_spans.distinct()), text=redacted_text
    )
