"""Exact substring deduplication: remove long passages found in earlier documents, using one FM-index per shard.

Querying every shard with every document would cost O(documents * shards), so text is first routed to the only shard
where it can match:

1. A window's *anchor* is its minimizer, the minimum hash of its short word n-grams. Identical windows have the same
   anchor, and adjacent windows usually do too. Windows whose anchor occurs in no other document are skipped.
2. All windows with the same anchor go to the shard of the first document containing it. A copied passage therefore
   stays contiguous and reaches the shard that indexes the original.
3. For skewed anchors with too many occurrences for one shard, identical passages are searched only for the first and
   last documents containing them. Their windows are rerouted by full-window hash. If that key is also skewed, its
   occurrences are salted across several shards, each of which indexes the original.

Matches are verified within each shard on the actual words: each passage is queried against the index, and the
intervals whose matching statistics reach the window length are reported.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    arrow_schema,
    join_on_row_key,
    total_span_length,
    remove_word_spans,
    select_keyed_texts,
    map_text_batches,
    merge_spans,
    materialize,
    stored_briefly,
)
from millrace.llm.fm_index import FMIndex
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup

# A passage is a slice of a row's text starting at word index `offset`.
_PASSAGE_KEY = (*ROW_KEY, "offset")
_ANCHOR_SCHEMA = f"{ROW_KEY_SCHEMA}, offset INT, anchor BIGINT, start INT, windows INT"
_ROUTED_PASSAGE_SCHEMA = f"""{ROW_KEY_SCHEMA}, offset INT, text STRING, n_words INT,
    home BIGINT, spread BIGINT, is_first BOOLEAN, is_last BOOLEAN"""
_INTERVAL_SCHEMA = f"{ROW_KEY_SCHEMA}, start INT, end INT"

# Passages are searched in lockstep, so their length is capped. Long documents get one routing key (`home`) per bucket.
_WINDOWS_PER_PASSAGE = 256
_WORDS_PER_BUCKET = 2048


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least `window` words. The other fields affect only performance.

    An anchor covers `anchor_words` words and is treated as skewed above `max_holders` occurrences. Each shard holds
    about `shard_words` words, which bounds task memory.
    """

    window: int = 50
    anchor_words: int = 16
    max_holders: int = 128
    shard_words: int = 600_000


def find_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return `repeat_spans` for each distinct row that repeats text from a document with a smaller ID.

    A word is in a span if it is part of `config.window` consecutive words that occur in such a document. Spans use
    zero-based word offsets with an exclusive end. Repeats within a text, or between rows with the same ID, are not
    reported. Rows with a null ID are ignored.
    """
    full_texts = with_columns(
        select_keyed_texts(docs).filter("doc_id IS NOT NULL"), offset="0"
    )
    passages = _route_passages(
        full_texts, min(config.anchor_words, config.window), config
    )
    unskewed_matches = _search_passages(
        with_columns(passages.filter("spread = 1"), indexed="NOT is_last"), config
    )
    return _merge(
        unskewed_matches.unionByName(
            _search_skewed_passages(passages.filter("spread > 1"), config)
        )
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return all documents with the `find_repeats` spans removed from `text`, adding `repeat_spans` and `n_removed`.

    Remaining words and the whitespace between them are preserved. Spans are null for unchanged or null text.
    """
    return with_columns(
        join_on_row_key(docs, find_repeats(docs, config)),
        text=remove_word_spans("text", "repeat_spans"),
        n_removed=total_span_length("repeat_spans"),
    )


def _merge(intervals: DataFrame) -> DataFrame:
    spans = aggregate(intervals, ROW_KEY, spans="collect_list(struct(start, end))")
    return spans.selectExpr(*ROW_KEY, f"{merge_spans('spans')} AS repeat_spans")


def _search_passages(passages: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Shuffle routed passages to their shards and return the intervals that match an earlier `indexed` passage."""
    (total_words,) = passages.selectExpr("coalesce(sum(n_words), 0)").first()
    n_shards = max(
        math.ceil(total_words / config.shard_words),
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    n_salts = f"least(spread, {n_shards})"
    salts = f"if(is_first, sequence(0L, {n_salts} - 1), array(pmod(xxhash64({', '.join(_PASSAGE_KEY)}), {n_salts})))"
    sharded = passages.selectExpr("*", f"explode({salts}) AS salt").selectExpr(
        f"(pmod(home, {n_shards}) + salt) % {n_shards} AS shard",
        *_PASSAGE_KEY,
        "text",
        "indexed",
        "is_first",
    )
    schema = arrow_schema(_INTERVAL_SCHEMA)
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, config.window, schema), _INTERVAL_SCHEMA
    )


def _search_skewed_passages(
    passages: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Like `_search_passages`, but deduplicate first so the window count scales with the number of distinct passages.

    After the first document containing a passage, every later one is a full match, so the last can represent them all.
    """
    hashed = with_columns(passages, digest="unhex(sha2(text, 256))")
    distinct = aggregate(
        hashed,
        ["digest"],
        first_id="min(doc_id)",
        last_id="max(doc_id)",
        text="any_value(text)",
    )
    distinct = materialize(with_columns(distinct, passage_hash="xxhash64(text)"))
    representatives = distinct.selectExpr(
        "explode(array_distinct(array(first_id, last_id))) AS doc_id",
        "passage_hash AS text_hash",
        "0 AS offset",
        "text",
    )
    rerouted = with_columns(
        _route_passages(representatives, config.window, config), indexed="is_first"
    )
    matches = _merge(_search_passages(rerouted, config)).toDF(
        "stand_in", "passage_hash", "spans"
    )
    occurrences = with_columns(
        join_lookup(
            hashed.select(*_PASSAGE_KEY, "digest"), distinct.drop("text"), ["digest"]
        ),
        stand_in="if(doc_id = first_id, first_id, last_id)",
    )
    relative_spans = join_lookup(
        occurrences, matches, ["stand_in", "passage_hash"]
    ).selectExpr(*_PASSAGE_KEY, "inline(spans)")
    return relative_spans.selectExpr(
        *ROW_KEY, "offset + start AS start", "offset + end AS end"
    )


def _route_passages(
    passages: DataFrame, anchor_words: int, config: RepeatSearchConfig
) -> DataFrame:
    """Extract windows whose anchor occurs in multiple documents and materialize them as single-route passages."""
    extract_anchors = partial(
        _extract_anchors, anchor_words=anchor_words, window=config.window
    )
    with stored_briefly(
        map_text_batches(passages, extract_anchors, _ANCHOR_SCHEMA)
    ) as anchors:
        routed = join_lookup(
            passages, _compute_routes(anchors, config.max_holders), _PASSAGE_KEY
        )
        split_passages = map_text_batches(
            routed,
            partial(_split_passages, window=config.window),
            _ROUTED_PASSAGE_SCHEMA,
        )
        return materialize(split_passages.dropDuplicates(_PASSAGE_KEY))


def _compute_routes(anchors: DataFrame, max_occurrences: int) -> DataFrame:
    """Return each passage's runs of windows with a shared anchor, and the routing key (`home`) of each run.

    `spread` is the number of shards needed for the anchor's occurrences. `is_first` and `is_last` mark the first and
    last documents containing the anchor.
    """
    bucket = f"(offset + start) div {_WORDS_PER_BUCKET}"
    shared_anchors = aggregate(
        anchors,
        ["anchor"],
        first_id="min(doc_id)",
        last_id="max(doc_id)",
        home=f"xxhash64(min(doc_id), min({bucket}), max({bucket}))",
        spread=f"shiftleft(1L, CAST(ceil(log2(ceil(count(*) / {max_occurrences}))) AS INT))",
    ).filter("first_id < last_id")
    route = "struct(start, windows, home, spread, doc_id = first_id AS is_first, doc_id = last_id AS is_last)"
    occurrences = join_lookup(anchors, shared_anchors, ["anchor"])
    return aggregate(
        occurrences, _PASSAGE_KEY, routes=f"sort_array(collect_set({route}))"
    )


def _extract_anchors(passages: pa.RecordBatch, anchor_words: int, window: int) -> dict:
    """Return one row per run of consecutive windows with the same anchor."""
    words = arrays.find_words(passages["text"])
    minimizers = arrays.window_minima(
        arrays.ngram_hashes(words.hashes(), anchor_words), window - anchor_words + 1
    )
    row, start = arrays.expand_lengths(
        np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    anchor = minimizers[words.bounds[row] + start].view(np.int64)
    first, last = arrays.run_bounds(arrays.run_start_mask(row, anchor))
    keys = {name: passages[name].take(row[first]) for name in _PASSAGE_KEY}
    return {
        **keys,
        "anchor": anchor[first],
        "start": start[first],
        "windows": last - first + 1,
    }


def _split_passages(passages: pa.RecordBatch, window: int) -> dict:
    """Return one row per run of consecutive windows with the same route."""
    routes = passages["routes"].flatten()
    route_index, window_offset = arrays.expand_lengths(
        np.asarray(routes.field("windows"))
    )
    row = arrays.expand_lengths(np.asarray(passages["routes"].value_lengths()))[0][
        route_index
    ]
    start, routing_key, n_salts, is_first, is_last = (
        np.asarray(routes.field(name))[route_index]
        for name in ("start", "home", "spread", "is_first", "is_last")
    )
    start = start + window_offset
    first, last = arrays.run_bounds(
        arrays.run_start_mask(
            row, routing_key, n_salts, is_first, start - np.arange(len(start))
        )
    )
    first, last = arrays.run_bounds(
        arrays.expand_lengths(last - first + 1)[1] % _WINDOWS_PER_PASSAGE == 0
    )
    words, row, n_words = (
        arrays.find_words(passages["text"]),
        row[first],
        last - first + window,
    )
    first_word = words.bounds[row] + start[first]
    return {
        **{name: passages[name].take(row) for name in ROW_KEY},
        "offset": np.asarray(passages["offset"])[row] + start[first],
        "text": words.strings(first_word, first_word + n_words),
        "n_words": n_words,
        "home": routing_key[first],
        "spread": n_salts[first],
        "is_first": is_first[first],
        "is_last": np.logical_and.reduceat(is_last, first),
    }


def _search_shard(shard: pa.Table, window: int, schema: pa.Schema) -> pa.Table:
    """Build an FM-index over the shard's potential originals and query it with the potential duplicates."""
    indexed_rows = np.flatnonzero(shard["indexed"])
    query_rows = np.flatnonzero(pc.invert(shard["is_first"]))
    if not len(indexed_rows) or not len(query_rows):
        return schema.empty_table()
    words = pc.ascii_split_whitespace(shard["text"].combine_chunks())
    encoded = words.flatten().dictionary_encode()
    offsets = np.asarray(words.offsets, np.int64)
    symbols = np.asarray(encoded.indices) + 1
    lengths = np.diff(offsets)
    _, doc_ranks = np.unique(shard["doc_id"], return_inverse=True)

    def gather_passages(rows: np.ndarray) -> tuple:
        return (
            symbols[arrays.concat_ranges(offsets[rows], lengths[rows])],
            arrays.offsets(lengths[rows]),
            doc_ranks[rows],
        )

    match_lengths = FMIndex(
        *gather_passages(indexed_rows), len(encoded.dictionary)
    ).matching_statistics(*gather_passages(query_rows))
    passage_index, start = arrays.expand_lengths(lengths[query_rows])
    is_maximal = (match_lengths >= window) & arrays.run_start_mask(
        passage_index, start + match_lengths
    )
    row = query_rows[passage_index[is_maximal]]
    start = np.asarray(shard["offset"])[row] + start[is_maximal]
    keys = {name: shard[name].take(row) for name in ROW_KEY}
    return pa.Table.from_pydict(
        {**keys, "start": start, "end": start + match_lengths[is_maximal]}, schema
    )
