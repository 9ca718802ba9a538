"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

Shingles are hashed into groups, and each set's per-group counts form a vector. An R-tree bounds the overlap with all
vectors in a bounding box by summing coordinate-wise minima. The remaining candidates are verified on their shingles.

A single tree over the whole corpus would prune too little, so a lossless blocking step runs first:

1. Identical sets are deduplicated into one equivalence class, which is compared only once.
2. Similar sets differ in few shingles. With more hash groups than differences, some groups must be identical, so each
   set emits *signatures* for enough of its largest groups to guarantee a match.
3. Sets that share a signature are assigned to a block keyed by their minimum set hash. To limit skew, large blocks are
   split into slices. Each pair of slices is a *tile* of bounded size, which spreads near duplicates over many tasks.
4. In a large block, sets close to the centroid (the majority shingles) are provably similar to each other. They form a
   *clique* and are compared only with sets outside it.

Pairs are never shuffled. Each task returns a link count per set and a spanning forest of its links.
Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm import arrays
from millrace.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    arrow_schema,
    select_keyed_texts,
    map_text_batches,
    iter_slices,
    materialize,
    stored_briefly,
    anti_join_on_row_key,
)
from millrace.llm.rtree import CountTree, is_similar
from millrace.llm.shingles import (
    FlattenedSets,
    build_count_vectors,
    compute_shingle_sets,
)
from millrace.operators.components import connected_components, merge_trees
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup

_CLASS_KEY = ("set_hash", "set_check")
_CLASS_KEY_SCHEMA = "set_hash BIGINT, set_check BIGINT"
_SETS_SCHEMA = f"{ROW_KEY_SCHEMA}, n_shingles BIGINT, {_CLASS_KEY_SCHEMA}, signatures ARRAY<BIGINT>"
_LINKS_SCHEMA = f"{_CLASS_KEY_SCHEMA}, node BIGINT, peer BIGINT, n_links BIGINT"

# The low bits of a signature store its scale: log2 of the number of groups the set was hashed into.
_SCALE_MASK = 63

# Each set emits extra signatures so that it can drop that many of its most frequent ones, usually boilerplate.
_EXTRA_SIGNATURES = 2
_GROUPS_PER_EXTRA_SIGNATURE = 32

_CENTROID_SAMPLE_SIZE = 100
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Documents are linked if their `shingle_words`-word shingle sets have Jaccard similarity of at least `min_percent`.

    The other settings affect only performance: `dimensions` is the count vector length, and `slice_shingles` is the
    approximate number of shingles per block slice, which bounds task memory.
    """

    shingle_words: int = 5
    min_percent: int = 80
    dimensions: int = 128
    slice_shingles: int = 400_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie above 0 and at most at 100 percent"
            )


def cluster_similar_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each document's `n_shingles`, `n_links` (the number of other similar rows) and `component_id`.

    Text is ASCII-lowercased, and a text shorter than the shingle size is treated as a single shingle. `component_id`
    is the minimum document ID in the connected component; an ID shared by several linked texts merges their
    components. Rows with no words or a null ID have no links and use their own ID as `component_id`.
    """
    texts = select_keyed_texts(docs)
    can_link = "n_shingles > 0 AND doc_id IS NOT NULL"
    with stored_briefly(
        map_text_batches(
            texts, partial(_compute_set_signatures, join=join), _SETS_SCHEMA
        )
    ) as hashed_sets:
        sets = materialize(hashed_sets.drop("signatures"))
        blocks = materialize(_assign_candidate_blocks(hashed_sets.filter(can_link)))
    classes = aggregate(
        sets.filter(can_link),
        _CLASS_KEY,
        first=f"min(struct({', '.join(ROW_KEY)}))",
        copies="count(*)",
        weight=f"max(n_shingles) + {join.dimensions}",
    )
    classes = materialize(classes.select(*_CLASS_KEY, "first.*", "copies", "weight"))
    with_text = join_lookup(
        texts, classes.join(blocks, "set_hash"), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    with stored_briefly(with_text) as members:
        cliques = materialize(_assign_cliques(members, join))
        tile_links = _compare_in_tiles(
            members.join(cliques, list(_CLASS_KEY), "left"), join
        )
        links = materialize(
            tile_links.unionByName(
                _link_within_cliques(classes.join(cliques, list(_CLASS_KEY)))
            )
        )

    roots = connected_components(links.filter("node != peer")).withColumnRenamed(
        "node", "doc_id"
    )
    class_components = (
        classes.join(
            aggregate(links, _CLASS_KEY, n_links="sum(n_links)"),
            list(_CLASS_KEY),
            "left",
        )
        .join(roots, "doc_id", "left")
        .selectExpr(
            *_CLASS_KEY,
            "coalesce(root, doc_id) AS component_id",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
    )
    unlinkable = with_columns(
        sets.filter(f"NOT ({can_link})"), component_id="doc_id", n_links="0L"
    )
    report = join_lookup(
        sets.filter(can_link), class_components, _CLASS_KEY
    ).unionByName(unlinkable)
    return report.select(*ROW_KEY, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the document with the minimum ID in each component. All rows with that ID or a null ID are retained."""
    return anti_join_on_row_key(
        docs, cluster_similar_documents(docs, join).filter("doc_id != component_id")
    )


def _assign_candidate_blocks(sets: DataFrame) -> DataFrame:
    """Return the sorted candidate `blocks` for each `set_hash` that shares a signature with another set.

    Dropping the most frequent signatures is safe: two similar sets share more signatures than either drops, and both
    drop them in the same order, so both retain their rarest shared signature.
    """
    signatures = sets.selectExpr("set_hash", "explode(signatures) AS signature")
    signature_stats = aggregate(
        signatures,
        ["signature"],
        block="min(set_hash)",
        other="max(set_hash)",
        holders="count(*)",
    )
    # Materialize the few shared signatures to release the full signature shuffle before the join starts another.
    ranked_blocks = aggregate(
        join_lookup(
            signatures,
            materialize(signature_stats.filter("block < other").drop("other")),
            ["signature"],
        ),
        [
            "set_hash",
            f"shiftleft(1L, CAST(signature & {_SCALE_MASK} AS INT)) AS groups",
        ],
        held="sort_array(collect_set(struct(holders, signature, block)), false).block",
    )
    n_extra = f"{_EXTRA_SIGNATURES} + groups div {_GROUPS_PER_EXTRA_SIGNATURE}"
    pruned_blocks = ranked_blocks.selectExpr(
        "set_hash", f"array_distinct(slice(held, {n_extra} + 1, size(held))) AS blocks"
    )
    merge_expr = "sort_array(array_distinct(flatten(collect_list(blocks))))"
    return aggregate(
        pruned_blocks.filter("size(blocks) > 0"), ["set_hash"], blocks=merge_expr
    )


def _slice_count(
    join: JaccardJoin, weight_expr: str = "weight", set_count_expr: str = "sets"
) -> str:
    return f"least(ceil(({weight_expr}) / {join.slice_shingles}), {set_count_expr})"


def _assign_cliques(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign a `clique` to each class close to the centroid of its largest block, if that block needs slicing.

    Centroids are estimated from a sample. Their quality affects only the number of comparisons, not the links found.
    """
    memberships = members.selectExpr(*_CLASS_KEY, "weight", "explode(blocks) AS crowd")
    block_sizes = aggregate(
        memberships, ["crowd"], weight="sum(weight)", sets="count(*)"
    )
    oversized = join_lookup(
        memberships,
        with_columns(block_sizes, slices=_slice_count(join)).filter("slices > 1"),
        ["crowd"],
    )
    largest_blocks = aggregate(
        oversized, _CLASS_KEY, largest="max(struct(sets, slices, crowd))"
    )
    candidates = members.select(*_CLASS_KEY, "text").join(
        largest_blocks.select(*_CLASS_KEY, "largest.*"), list(_CLASS_KEY)
    )
    samples = candidates.filter(
        f"pmod(set_check, greatest(slices, sets div {_CENTROID_SAMPLE_SIZE})) = 0"
    ).groupBy("crowd")
    centroids = samples.applyInArrow(
        lambda sample: _find_majority_shingles(sample, join),
        "crowd BIGINT, centre ARRAY<BIGINT>",
    )
    with_centroid = join_lookup(candidates, centroids, ["crowd"])
    return map_text_batches(
        with_centroid,
        partial(_match_to_centroids, join=join),
        f"{_CLASS_KEY_SCHEMA}, clique BIGINT",
    )


def _link_within_cliques(clique_members: DataFrame) -> DataFrame:
    totals = aggregate(
        clique_members, ["clique"], peer="min(doc_id)", all_copies="sum(copies)"
    )
    joined = join_lookup(clique_members, totals, ["clique"])
    return joined.selectExpr(
        *_CLASS_KEY, "doc_id AS node", "peer", "all_copies - copies AS n_links"
    )


def _slice_blocks(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each block's largest clique (`core`), number of `slices` and estimated `load`.

    The first `loose_slices` slices hold the sets outside the core; the remaining slices hold the core.
    """
    memberships = members.selectExpr("weight", "clique", "explode(blocks) AS block")
    blocks = aggregate(
        aggregate(
            memberships, ["block", "clique"], weight="sum(weight)", sets="count(*)"
        ),
        ["block"],
        weight="sum(weight)",
        sets="sum(sets)",
        core="max(struct(nvl2(clique, weight, 0) AS weight, nvl2(clique, sets, 0) AS sets, clique))",
    )
    non_core_slices = _slice_count(join, "weight - core.weight", "sets - core.sets")
    return blocks.filter("sets > greatest(core.sets, 1)").selectExpr(
        "block",
        "core.clique AS core",
        f"{non_core_slices} AS loose_slices",
        f"{non_core_slices} + {_slice_count(join, 'core.weight', 'core.sets')} AS slices",
        "double(weight - core.weight) * slices + double(core.weight) * loose_slices AS load",
    )


def _compare_in_tiles(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Replicate each class's text to its tiles, group tiles into bounded-size bundles and apply `_link_bundle`."""
    blocks = materialize(_slice_blocks(members, join))
    (total_load,) = blocks.selectExpr("coalesce(sum(load), 0)").first()
    n_bundles = max(
        math.ceil(total_load / join.slice_shingles),
        members.sparkSession.sparkContext.defaultParallelism,
    )

    block_members = join_lookup(
        members.selectExpr("*", "posexplode(blocks) AS (rank, block)"),
        blocks,
        ["block"],
    )
    core_slice = "loose_slices + pmod(set_check, slices - loose_slices)"
    non_core_slice = "pmod(set_check, loose_slices)"
    tiled = with_columns(
        block_members, slice=f"if(clique = core, {core_slice}, {non_core_slice})"
    ).selectExpr(
        "*",
        "explode(sequence(0, if(clique = core, loose_slices, slices) - 1)) AS facing",
    )
    tile_index = "greatest(slice, facing) * (greatest(slice, facing) + 1) div 2 + least(slice, facing)"
    bundled = tiled.selectExpr(
        f"(pmod(xxhash64(block), {n_bundles}) + {tile_index}) % {n_bundles} AS bundle",
        *("block", "slice", "facing", *_CLASS_KEY, "doc_id", "copies", "text"),
        "slice(blocks, 1, rank) AS earlier_blocks",
        "coalesce(clique, set_check) AS clique",
    )
    schema = arrow_schema(_LINKS_SCHEMA)
    return bundled.groupBy("bundle").applyInArrow(
        lambda bundle: _link_bundle(bundle, join, schema), _LINKS_SCHEMA
    )


def _compute_set_signatures(texts: pa.RecordBatch, join: JaccardJoin) -> dict:
    """Compute each shingle set's size, hashes and signatures.

    Signatures are emitted at the set's own scale and at the scale of any larger set it could match.
    """
    shingles, sizes = compute_shingle_sets(texts["text"], join.shingle_words)
    offsets = arrays.offsets(sizes)
    rehashed = arrays.mix64(shingles)
    min_scale = _log2_group_count(sizes, join)
    max_scale = _log2_group_count(sizes * 100 // join.min_percent, join)
    row, scale_offset = arrays.expand_lengths(
        np.where(sizes > 0, max_scale - min_scale + 1, 0)
    )
    scale = min_scale[row] + scale_offset
    n_groups = 1 << scale

    indices = arrays.concat_ranges(offsets[row], sizes[row])
    group_offsets = arrays.offsets(n_groups)
    bins = np.repeat(group_offsets[:-1], sizes[row]) + (
        shingles[indices].view(np.int64) & np.repeat(n_groups - 1, sizes[row])
    )
    grouping_ids, group_ids = arrays.expand_lengths(n_groups)
    group_hashes = arrays.mix64(group_ids)
    np.add.at(group_hashes, bins, rehashed[indices])
    signatures = group_hashes.view(np.int64) & ~_SCALE_MASK | scale[grouping_ids]

    largest_first = np.argsort(
        (grouping_ids << 32) - np.bincount(bins, minlength=len(group_ids)),
        kind="stable",
    )
    n_signatures = (
        _max_symmetric_difference(sizes[row], join)
        + 1
        + _EXTRA_SIGNATURES
        + n_groups // _GROUPS_PER_EXTRA_SIGNATURE
    )
    selected_signatures = signatures[
        largest_first[arrays.concat_ranges(group_offsets[:-1], n_signatures)]
    ]
    signature_offsets = arrays.offsets(n_signatures)[
        np.searchsorted(row, np.arange(len(sizes) + 1))
    ]
    return {
        **{name: texts[name] for name in ROW_KEY},
        "n_shingles": sizes,
        "set_hash": arrays.segment_sums(shingles, offsets).view(np.int64),
        "set_check": arrays.segment_sums(rehashed, offsets).view(np.int64),
        "signatures": pa.ListArray.from_arrays(signature_offsets, selected_signatures),
    }


def _max_symmetric_difference(sizes: np.ndarray, join: JaccardJoin) -> np.ndarray:
    """Return the maximum number of shingles by which a set of each size can differ from a similar set."""
    return sizes * (100 - join.min_percent) // join.min_percent


def _log2_group_count(sizes: np.ndarray, join: JaccardJoin) -> np.ndarray:
    """Return log2 of a group count large enough that the smallest fifth of a set's groups need no signature."""
    return np.ceil(
        np.log2(
            (_max_symmetric_difference(sizes, join) + 1 + _EXTRA_SIGNATURES) * 4 / 3
        )
    ).astype(np.int64)


def _find_majority_shingles(sample: pa.Table, join: JaccardJoin) -> pa.Table:
    """Return a block's centroid: the shingles present in more than half of its sampled members."""
    shingles, counts = np.unique(
        compute_shingle_sets(sample["text"], join.shingle_words)[0], return_counts=True
    )
    centroid = shingles[2 * counts > len(sample)].view(np.int64)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": pa.ListArray.from_arrays([0, len(centroid)], centroid),
        }
    )


def _match_to_centroids(members: pa.RecordBatch, join: JaccardJoin) -> dict:
    """Return the sets that are close to their centroid, with the centroid's hash as their clique ID.

    Two sets that each lack at most m of a centroid's c shingles, and add at most e, have an intersection of at least
    c - 2m and a union of at most c + 2e. The bound is linear, so any two sets that meet the threshold when paired with
    themselves also meet it with each other.
    """
    shingles, sizes = compute_shingle_sets(members["text"], join.shingle_words)
    centroids = np.asarray(members["centre"].flatten())
    centroid_sizes = np.asarray(members["centre"].value_lengths())
    combined_sets = FlattenedSets(
        np.concatenate([shingles.view(np.int64), centroids]),
        np.concatenate([sizes, centroid_sizes]),
    )
    overlaps = combined_sets.overlaps(
        np.arange(len(sizes)), np.arange(len(sizes)) + len(sizes)
    )
    is_close = 100 * (2 * overlaps - centroid_sizes) >= join.min_percent * (
        centroid_sizes + 2 * (sizes - overlaps)
    )
    clique_ids = arrays.segment_sums(
        centroids.view(np.uint64), arrays.offsets(centroid_sizes)
    ).view(np.int64)
    return {
        **{name: members[name].filter(is_close) for name in _CLASS_KEY},
        "clique": clique_ids[is_close],
    }


def _tree_order(
    bundle: pa.Table, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by tile, slice and size, and the range of later positions to compare each row with."""
    block, own_slice, other_slice = (
        np.asarray(bundle[name]) for name in ("block", "slice", "facing")
    )
    tile = (
        block,
        np.minimum(own_slice, other_slice),
        np.maximum(own_slice, other_slice),
    )
    order = np.lexsort((sizes, own_slice, *tile))

    def run_ends(*columns: np.ndarray) -> np.ndarray:
        first, last = arrays.run_bounds(
            arrays.run_start_mask(*(column[order] for column in columns))
        )
        return np.repeat(last + 1, last - first + 1)

    return (
        order,
        np.where(
            (own_slice == other_slice)[order],
            np.arange(len(order)) + 1,
            run_ends(own_slice, *tile),
        ),
        run_ends(*tile),
    )


def _link_bundle(bundle: pa.Table, join: JaccardJoin, schema: pa.Schema) -> pa.Table:
    """Find the links within each tile. A pair that shares several blocks is counted only in the first."""
    batches = [
        compute_shingle_sets(batch["text"], join.shingle_words)
        for batch in iter_slices(bundle)
    ]
    shingles, sizes = map(np.concatenate, zip(*batches))
    order, starts, ends = _tree_order(bundle, sizes)
    tree = CountTree(build_count_vectors(shingles, sizes, join.dimensions)[order])
    sets = FlattenedSets(shingles, sizes)
    earlier_blocks = bundle["earlier_blocks"].combine_chunks()
    earlier_blocks = FlattenedSets(
        np.asarray(earlier_blocks.flatten()), np.asarray(earlier_blocks.value_lengths())
    )

    threshold = Fraction(join.min_percent, 100)
    copies = np.asarray(bundle["copies"])
    clique_ids = np.asarray(bundle["clique"])
    roots = np.arange(len(order))
    n_links = np.zeros(len(order), np.int64)
    for queries in np.array_split(
        np.arange(len(order)), math.ceil(len(order) / _QUERY_BATCH_SIZE)
    ):
        left, right = (
            order[positions]
            for positions in tree.candidates(queries, starts, ends, threshold)
        )
        should_compare = (clique_ids[left] != clique_ids[right]) & (
            earlier_blocks.overlaps(left, right) == 0
        )
        left = left[should_compare]
        right = right[should_compare]
        is_match = is_similar(
            sets.overlaps(left, right), sizes[left] + sizes[right], threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = merge_trees(roots, left, right)

    rows = np.flatnonzero(n_links)
    doc_ids = np.asarray(bundle["doc_id"])
    keys = {name: bundle[name].take(rows) for name in _CLASS_KEY}
    return pa.Table.from_pydict(
        {
            **keys,
            "node": doc_ids[rows],
            "peer": doc_ids[roots[rows]],
            "n_links": n_links[rows],
        },
        schema,
    )
