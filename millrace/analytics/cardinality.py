"""Series and tag cardinality analysis for tracking point store growth."""

from datetime import date

from pyspark.sql import DataFrame

from millrace.functions.times import utc_date
from millrace.operators.frames import aggregate, with_columns
from millrace.session import reliable_checkpoint

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def compute_tag_cardinality(points_df: DataFrame) -> DataFrame:
    """Return each tag key's distinct value count, series count, and series count if the tag were dropped.

    Points are aggregated by series first. A tag set's 192-bit digest is the XOR of its tag hashes, so removing
    a tag from the digest takes one more XOR, and the cost is linear in the number of tags.
    """
    series_df = aggregate(
        points_df, ["sort_array(map_entries(tags)) AS tag_set"], point_count="count(*)"
    )
    hash_exprs = {
        f"digest_{seed}": f"xxhash64({seed}, tag.key, tag.value)" for seed in range(3)
    }
    digest_exprs = {
        name: f"reduce(tag_set, 0L, (so_far, tag) -> so_far ^ {sql})"
        for name, sql in hash_exprs.items()
    }
    tags_df = with_columns(series_df, **digest_exprs).selectExpr(
        "point_count", *digest_exprs, "explode(tag_set) AS tag"
    )
    value_stats_df = aggregate(
        tags_df,
        ["tag.key AS tag_key", "tag.value AS value"],
        points="sum(point_count)",
        series="count(*)",
    )
    key_stats_df = aggregate(
        value_stats_df,
        ["tag_key"],
        point_count="sum(points)",
        value_count="count(*)",
        series_count="sum(series)",
        top_value="min(struct(-points, value)).value",
    )
    without_key_df = aggregate(
        tags_df,
        ["tag.key AS tag_key"],
        series_without_key=f"count(DISTINCT {', '.join(f'{name} ^ {sql}' for name, sql in hash_exprs.items())})",
        point_count="sum(point_count)",
    )
    # Both sides of the join read the same columns of `series_df`, which lets Spark compute it once.
    return key_stats_df.join(
        without_key_df.hint("merge"), ["tag_key", "point_count"]
    ).select(
        "tag_key",
        "point_count",
        "value_count",
        "series_count",
        "series_without_key",
        "top_value",
    )


def find_frequent_tags(points_df: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return tag values present on at least `min_fraction` of all points, with the total count as `point_total`.

    Counts are exact, since partial aggregation already reduces a hot key to one row per task. A null sentinel
    tag is appended to every point to compute the total in the same pass.
    """
    tags_df = points_df.selectExpr(
        "inline(array_append(map_entries(tags), NULL)) AS (tag_key, tag_value)"
    )
    counts_df = reliable_checkpoint(
        aggregate(tags_df, ["tag_key", "tag_value"], estimated_count="count(*)")
    )
    point_total = (
        counts_df.filter("tag_key IS NULL").selectExpr("sum(estimated_count)").scalar()
    )
    return counts_df.withColumn("point_total", point_total).filter(
        f"tag_key IS NOT NULL AND estimated_count >= {min_fraction} * point_total"
    )


def build_daily_series_sketches(points_df: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of series per measurement and ingestion day."""
    return aggregate(
        points_df,
        ["measurement", f"{utc_date('unix_millis(ingest_ts)')} AS ingest_day"],
        point_count="count(*)",
        sketch=f"hll_sketch_agg(series, {_HLL_LG_CONFIG_K})",
    )


def estimate_series_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative series cardinality per measurement from the daily sketches."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY measurement ORDER BY ingest_day)"
    )
    return sketches_df.selectExpr(
        "measurement",
        "ingest_day",
        "point_count",
        "hll_sketch_estimate(sketch) AS day_series",
        f"hll_sketch_estimate({cumulative_sketch}) AS total_series",
    )


def estimate_series_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into point counts and estimated series counts per measurement. Both dates are inclusive."""
    return aggregate(
        sketches_df.filter(
            f"ingest_day BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        ),
        ["measurement"],
        point_count="sum(point_count)",
        series_count="hll_sketch_estimate(hll_union_agg(sketch))",
    )
