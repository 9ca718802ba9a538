"""Finding and removing benchmark text in training documents.

The hashes of the benchmark's word windows are broadcast, and every window of every document probes them where the
text is read. Only hits are shuffled; they are verified word for word. Only built-in functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from millrace.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    join_on_row_key,
    total_span_length,
    remove_word_spans,
    select_keyed_texts,
    merge_spans,
    materialize,
    anti_join_on_row_key,
    split_words,
)
from millrace.operators.frames import aggregate, compute_once, with_columns, union_all
from millrace.operators.joins import join_lookup

# After A to Z are lower-cased: runs of digits, small letters and anything beyond ASCII.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RAW_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if benchmark windows of `window` words cover `min_percent` of its words or more.

    No broadcast holds more than about `hashes_per_scan` hashes; a larger benchmark takes several scans of the corpus.
    """

    window: int = 13
    min_percent: int = 5
    hashes_per_scan: int = 4_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report each document's `n_words`, `hit_spans` of words, `n_hit`, the `item_ids` met, and `contaminated`.

    `benchmark` has `item_id` and `text`. An item shorter than the window is one window, and one without words matches
    nothing. Ids are listed once each, as sorted strings; a null id causes hits but is not listed. A document without
    words is never contaminated.
    """
    windows = materialize(_build_benchmark_ngrams(benchmark, rule.window))
    shortest, count = windows.selectExpr(
        f"coalesce(min(size(gram)), {rule.window})", "count(*)"
    ).first()
    scans = max(1, math.ceil(count / rule.hashes_per_scan))
    parts = [
        windows.filter(f"pmod(xxhash64(gram), {scans}) = {scan}")
        for scan in range(scans)
    ]
    found = [
        materialize(_find_candidate_ngrams(docs, part, shortest)) for part in parts
    ]

    verified = join_lookup(
        union_all(found).filter("gram IS NOT NULL"), windows, ["gram"]
    )
    hits = aggregate(
        verified,
        ROW_KEY,
        spans="collect_set(struct(start, start + size(gram) AS end))",
        item_ids="sort_array(collect_set(item_id))",
    ).selectExpr(
        f"struct({', '.join(ROW_KEY)}) AS key",
        f"{merge_spans('spans')} AS spans",
        "item_ids",
    )
    rows = (
        found[0]
        .filter("is_first")
        .selectExpr(f"struct({', '.join(ROW_KEY)}) AS key", "n_words")
    )
    report = join_lookup(rows, hits, ["key"], "left").selectExpr(
        "key.*",
        "n_words",
        "coalesce(spans, array()) AS hit_spans",
        f"{total_span_length('spans')} AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )
    return with_columns(
        report,
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {rule.min_percent} * n_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents that are not contaminated."""
    return anti_join_on_row_key(
        docs, find_contamination(docs, benchmark, rule).filter("contaminated")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """All documents, with every hit word cut from `text`. `hit_spans` says which; it is null for untouched texts."""
    hits = (
        find_contamination(docs, benchmark, rule)
        .filter("n_hit > 0")
        .select(*ROW_KEY, "hit_spans")
        .distinct()
    )
    return with_columns(
        join_on_row_key(docs, hits),
        text=remove_word_spans("text", "hit_spans", _RAW_WORD_PATTERN),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING) AS item_id",
        f"{split_words(ascii_lower('text'), NORMALIZED_WORD_PATTERN)} AS words",
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {window}, 0))) AS start"
    )
    return starts.selectExpr(
        f"slice(words, start + 1, {window}) AS gram", "item_id"
    ).distinct()


def _find_candidate_ngrams(
    docs: DataFrame, known: DataFrame, shortest: int
) -> DataFrame:
    """The windows that hash like a `known` one, with their words as `gram`, and each document's first window anyway.

    Short items give windows of many lengths. So a position first probes with its `shortest` leading words, which tells
    it the lengths worth trying. All that runs in one generated loop, in which a document's words are never copied.
    """
    openings = aggregate(
        known,
        [f"xxhash64(slice(gram, 1, {shortest})) AS opening"],
        lengths="collect_set(size(gram))",
    )
    hashes = known.selectExpr("xxhash64(gram) AS hash", "true AS is_hit").distinct()

    split = compute_once(
        select_keyed_texts(docs),
        words=split_words(ascii_lower("text"), NORMALIZED_WORD_PATTERN),
    )
    starts = split.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {shortest}, 0))) AS start"
    )
    opening = f"xxhash64({', '.join(f'get(words, start + {place})' for place in range(shortest))})"
    opened = with_columns(starts, opening=opening).join(
        broadcast(openings), "opening", "left"
    )
    opened = opened.filter("lengths IS NOT NULL OR start = 0")
    tries = opened.selectExpr("*", "posexplode_outer(lengths) AS (attempt, length)")
    probes = with_columns(
        tries,
        gram="slice(words, start + 1, length)",
        is_first="start = 0 AND coalesce(attempt, 0) = 0",
    )
    return (
        probes.join(broadcast(hashes), expr("xxhash64(gram) = hash"), "left")
        .filter("is_hit OR is_first")
        .selectExpr(
            *ROW_KEY,
            "is_first",
            "bigint(size(words)) AS n_words",
            "start",
            "if(is_hit, gram, NULL) AS gram",
        )
    )
