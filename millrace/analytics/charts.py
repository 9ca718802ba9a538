"""Point aggregations for dashboards and long-term retention.

Both use values as a point store holds them, so overwritten values and duplicate writes are excluded.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame

from millrace.functions.line_protocol import tag_value
from millrace.functions.text import literal
from millrace.functions.times import (
    MINUTE_MS,
    floor_to_interval,
    is_plausible_time,
    utc_hour,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.points import explode_fields, merge_writes

_AGGREGATE_EXPRS = {
    "count": "double(count(*))",
    "mean": "avg(num_value)",
    "min": "min(num_value)",
    "max": "max(num_value)",
    "true_share": "avg(int(bool_value))",
}


@dataclass(frozen=True)
class Panel:
    """A dashboard panel that plots a statistic per interval, grouped by `tag` and optionally by field."""

    dashboard: str
    title: str
    statistic: str
    interval_minutes: int
    tag: str | None = None
    per_field: bool = False

    def __post_init__(self):
        if self.statistic not in _AGGREGATE_EXPRS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; use one of {', '.join(_AGGREGATE_EXPRS)}"
            )


def load_bundled_panels() -> list[Panel]:
    """Load the panel definitions from the bundled `dashboards.json`."""
    definitions = (resources.files(__package__) / "dashboards.json").read_text(
        encoding="utf-8"
    )
    return [Panel(**definition) for definition in json.loads(definitions)]


def downsample(points_df: DataFrame, tag: str = "site") -> DataFrame:
    """Compute hourly statistics per numeric field and tag value. The tag value column is named after `tag`."""
    tagged_df = with_columns(
        points_df, tag_value=f"coalesce(try_element_at(tags, {literal(tag)}), '')"
    )
    values_df = merge_writes(
        explode_fields(tagged_df.filter(is_plausible_time("time_ms"))),
        carry=["tag_value"],
    )
    return aggregate(
        values_df.filter("num_value IS NOT NULL"),
        ["tag_value", "field_key", f"{utc_hour('time_ms')} AS hour_start"],
        point_count="count(*)",
        series_count="count(DISTINCT series)",
        min_value="min(num_value)",
        max_value="max(num_value)",
        mean_value="avg(num_value)",
    ).withColumnRenamed("tag_value", tag)


def compute_panel_data(stored_df: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Compute the chart data for all `panels` in a single pass over the point store values.

    `tag_value` and `field_key` identify a line in the panel, and are empty strings if it is not grouped by them.
    """
    column_to_tag = {
        f"tag_{i}": tag
        for i, tag in enumerate(sorted({p.tag for p in panels if p.tag}))
    }
    tag_to_column = {tag: column for column, tag in column_to_tag.items()}

    def build_group_key(panel: Panel) -> str:
        return f"""struct(
            {literal(panel.dashboard)} AS dashboard,
            {literal(panel.title)} AS panel,
            {literal(panel.statistic)} AS statistic,
            {tag_to_column.get(panel.tag, literal(""))} AS tag_value,
            {"field_key" if panel.per_field else literal("")} AS field_key,
            timestamp_millis({floor_to_interval("time_ms", panel.interval_minutes * MINUTE_MS)}) AS interval_start)"""

    tagged_df = with_columns(
        stored_df,
        **{column: tag_value("series", tag) for column, tag in column_to_tag.items()},
    )
    exploded_df = tagged_df.filter(is_plausible_time("time_ms")).selectExpr(
        "num_value",
        "bool_value",
        f"inline(array({', '.join(map(build_group_key, panels))}))",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {sql}" for name, sql in _AGGREGATE_EXPRS.items()
    )
    return aggregate(
        exploded_df,
        ["dashboard", "panel", "statistic", "tag_value", "field_key", "interval_start"],
        value=f"CASE statistic {when_clauses} END",
    ).filter("value IS NOT NULL")
