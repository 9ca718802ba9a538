"""Queries on indexed documents, which have the searchable columns `id`, `t` and `v`."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.functions.numbers import stable_mean
from millrace.functions.text import literal
from millrace.functions.times import DAY_MS, HOUR_MS, epoch_ms, floor_to_interval
from millrace.operators.frames import aggregate, with_columns
from millrace.schemas import POSITION_KEY

MAX_PAGE_SIZE = 10_000


@dataclass(frozen=True)
class SearchQuery:
    """Document filters, combined with AND. `t_until` is exclusive; all other bounds are inclusive."""

    t_from: datetime | None = None
    t_until: datetime | None = None
    v_min: float | None = None
    v_max: float | None = None
    id: str | None = None

    def condition(self) -> str:
        """Return the query as a SQL predicate."""
        predicates = ["true"]
        for operator, timestamp in ((">=", self.t_from), ("<", self.t_until)):
            if timestamp is not None:
                predicates.append(
                    f"t {operator} timestamp_millis({epoch_ms(timestamp)})"
                )
        for operator, bound in ((">=", self.v_min), ("<=", self.v_max)):
            if bound is not None:
                predicates.append(f"v {operator} float('{float(bound)}')")
        if self.id is not None:
            predicates.append(f"id = {literal(self.id)}")
        return " AND ".join(predicates)


def get_latest_hits(
    documents_df: DataFrame,
    query: SearchQuery,
    page_size: int = 100,
    bodies_df: DataFrame | None = None,
) -> DataFrame:
    """Return the first page of matches, newest first, with `hit_rank` and `total_hits` columns.

    Each task keeps only its top `page_size` rows, which avoids a global sort of all matches.
    `documents_df` may omit `source` if `bodies_df` provides it by position key; only the page's rows are looked up.
    """
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"The page size must lie between 1 and {MAX_PAGE_SIZE}")
    matches_df = documents_df.filter(query.condition())
    page_df = matches_df.orderBy(
        ["t", *POSITION_KEY], ascending=[False, True, True]
    ).limit(page_size)
    if bodies_df is not None:
        page_df = bodies_df.select(*POSITION_KEY, "source").join(
            broadcast(page_df), list(POSITION_KEY)
        )
    return page_df.withColumn(
        "total_hits", matches_df.selectExpr("count(*)").scalar()
    ).selectExpr(
        "row_number() OVER (PARTITION BY total_hits ORDER BY t DESC, segment_id, event_offset) AS hit_rank",
        *POSITION_KEY,
        "id",
        "t",
        "v",
        "source",
        "total_hits",
    )


def compute_hourly_histogram(documents_df: DataFrame) -> DataFrame:
    """Compute counts and value statistics for all 24 hours of each day with at least one document."""
    hourly_df = aggregate(
        documents_df.filter("t IS NOT NULL"),
        [f"{floor_to_interval('unix_millis(t)', HOUR_MS)} AS hour_ms"],
        figures=f"""struct(
            count(*) AS document_count, count(DISTINCT id) AS id_count, count(v) AS value_count,
            double(min(v)) AS min_v, double(max(v)) AS max_v, {stable_mean("v")} AS mean_v)""",
    )
    daily_df = aggregate(
        hourly_df,
        [f"{floor_to_interval('hour_ms', DAY_MS)} AS day_ms"],
        by_hour="map_from_entries(collect_list(struct(hour_ms, figures)))",
    )
    hour_spine_df = daily_df.selectExpr(
        "by_hour",
        f"explode(sequence(day_ms, day_ms + {DAY_MS - 1}, {HOUR_MS})) AS hour_ms",
    )
    return with_columns(
        hour_spine_df, figures="try_element_at(by_hour, hour_ms)"
    ).selectExpr(
        "timestamp_millis(hour_ms) AS hour_start",
        *(
            f"coalesce(figures.{column}, 0) AS {column}"
            for column in ("document_count", "id_count", "value_count")
        ),
        "figures.min_v",
        "figures.max_v",
        "figures.mean_v",
    )
