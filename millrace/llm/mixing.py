"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The mix is a number of blocks. They are apportioned to the sources by highest quotients, and each source's blocks in
turn to its shards, which are hash partitions of bounded size. A shard then lays its documents end to end in a seeded
order and takes its quota of blocks from that tape, going round again where the source is to be repeated.

Only built-in functions are used. Sources may be as many as web hosts: they are ranked across tasks, never collected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from millrace.llm.corpus import (
    ROW_KEY,
    remove_word_spans,
    select_keyed_texts,
    row_identity,
    materialize,
    unique_column_name,
    word_count,
)
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.joins import join_lookup
from millrace.operators.ordered import Ordering, scan, series_sum, sum_before


@dataclass(frozen=True)
class MixConfig:
    """A mix of `budget` times the corpus's words, in which no word is taken more than `max_repeats` times.

    Each source gets its target to within about one block of `block_words` for each of its shards of `shard_words`.
    """

    budget: float = 1.0
    max_repeats: int = 2
    block_words: int = 32
    shard_words: int = 250_000
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Each document's `source` and `size` in words, computed once. A null source is a source like any other."""
    sized = select_keyed_texts(docs, source=col("source")).selectExpr(
        *ROW_KEY, "source", f"{word_count('text')} AS size"
    )
    return materialize(sized)


def assign_round_robin_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights of `cycle` over and over."""
    sources = with_columns(
        sizes.select("source").distinct(),
        pool="0",
        order="struct(source IS NULL, source)",
    )
    ranked = scan(sources, ["pool"], Ordering("order"), rank=sum_before("1"))
    return ranked.select(
        "source", lit(list(map(float, cycle)))[col("rank") % len(cycle)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Each source's `source_size` and `target`: its share of the budget by `weight`, but no more than it can supply.

    What capped sources cannot supply is shared among the rest, again by weight. A source without a positive weight
    gets nothing; of several weights for one source the greatest counts.
    """
    totals = aggregate(sizes, ["struct(source) AS key"], source_size="sum(size)")
    weighted = totals.join(
        aggregate(weights, ["struct(source) AS key"], weight="max(weight)"),
        "key",
        "left",
    )
    sources = with_columns(
        with_columns(
            weighted,
            weight="greatest(CAST(weight AS DOUBLE), 0d)",
            cap=f"{mix.max_repeats} * source_size",
        ),
        pool="0",
        supply="if(weight > 0, cap, 0)",
        order="struct(try_divide(cap, weight), key)",
    )
    # Sources reach their caps in this order. Supposing too few or too many capped understates the words per weight.
    running = scan(
        sources,
        ["pool"],
        Ordering("order"),
        capped_words=sum_before("supply"),
        capped_weight=sum_before("weight"),
        all_weight=series_sum("weight"),
        all_words=series_sum("source_size"),
    )
    level = f"max(try_divide({mix.budget!r}d * all_words - capped_words, all_weight - capped_weight))"
    (words_per_weight,) = running.selectExpr(f"coalesce({level}, 0d)").first()
    return running.selectExpr(
        "key.source",
        "source_size",
        f"least(cap, weight * {words_per_weight!r}d) AS target",
    )


def allocate_quotas(ballots: DataFrame) -> DataFrame:
    """Give each `pool`'s `seats` to its parties by the highest of `votes` / 1, / 3, / 5 and so on, as their `quota`.

    Ties go to the lesser `party`. No quota is further than half a seat from votes over a common divisor, which bounds
    it from both sides, so only some three quotients per party have to be ranked however many seats there are.
    """
    pools = aggregate(ballots, ["pool"], all_votes="sum(votes)", parties="count(*)")
    share = "coalesce(try_divide(votes, all_votes), 0)"
    bounded = with_columns(
        join_lookup(ballots, pools, ["pool"]),
        sure=f"greatest(floor({share} * (seats - parties / 2) - 0.5), 0)",
        at_most=f"floor({share} * (seats + parties / 2) + 1.5)",
    )
    contested = bounded.selectExpr("*", "explode(sequence(sure, at_most - 1)) AS seat")
    ranked = scan(
        with_columns(contested, order="struct(-votes / (2 * seat + 1), party, seat)"),
        ["pool"],
        Ordering("order"),
        rank=sum_before("1"),
        all_sure=series_sum("if(seat = sure, sure, 0)"),
    )
    return aggregate(
        ranked, ballots.columns, quota="max(sure) + count_if(all_sure + rank < seats)"
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Report for each row of `measure` its source's `source_size` and `target`, its `shard` and the words `taken`.

    `weights` has `source` and `weight`. Repeats are counted, and at most one document of a shard is taken in part.
    Documents without words are never taken. The result depends on the rows and the seed, not on their layout.
    """
    targets = materialize(
        with_columns(compute_source_targets(sizes, weights, mix), pool="0")
    )
    (blocks,) = targets.selectExpr(
        f"coalesce(round(sum(target)) / {mix.block_words}, 0)"
    ).first()
    sources = allocate_quotas(
        with_columns(
            targets, party="struct(source)", votes="target", seats=f"{round(blocks)}L"
        )
    )
    sources = materialize(
        sources.selectExpr("party AS pool", "source_size", "target", "quota AS seats")
    )

    draw = f"xxhash64({mix.seed}L, {', '.join(ROW_KEY)})"
    sharded = with_columns(
        join_lookup(with_columns(sizes, pool="struct(source)"), sources, ["pool"]),
        party=f"pmod({draw}, source_size div {mix.shard_words} + 1)",
    )
    quotas = allocate_quotas(
        materialize(
            aggregate(sharded, ["pool", "party"], votes="sum(size)", seats="max(seats)")
        )
    )

    tape = f"PARTITION BY pool, party ORDER BY {draw}, doc_id ROWS UNBOUNDED PRECEDING"
    placed = with_columns(sharded, before=f"sum(size) OVER ({tape}) - size").join(
        quotas.drop("seats"), ["pool", "party"]
    )
    wanted = f"least(quota * {mix.block_words}, votes * {mix.max_repeats})"
    taken = f"{wanted} div votes * size + least(greatest({wanted} % votes - before, 0), size)"
    return placed.selectExpr(
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "party AS shard",
        f"if(size = 0, 0, {taken}) AS taken",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, whole_documents: bool = True
) -> DataFrame:
    """The mixed corpus: each document as often as `plan` takes it, one of repeated rows standing for all.

    A copy that is taken in part is rounded to a whole one or none, or with `whole_documents` off is cut after its last
    taken word.
    """
    key = unique_column_name(docs)
    share, start = f"{key}share", f"{key}start"
    shares = aggregate(
        plan,
        [f"struct({', '.join(ROW_KEY)}, source) AS {key}"],
        size="max(size)",
        taken="sum(taken)",
    )
    if whole_documents:
        shares = with_columns(
            shares, taken="if(size = 0, 0, (2 * taken + size) div (2 * size) * size)"
        )
    shares = shares.filter("taken > 0").selectExpr(
        key, f"struct(size, taken) AS {share}"
    )
    rows = (
        docs.withColumn(key, row_identity(source=col("source")))
        .dropDuplicates([key])
        .join(shares, key)
    )
    copies = rows.withColumn(
        start, expr(f"explode(sequence(0, {share}.taken - 1, {share}.size))")
    )
    if not whole_documents:
        rest = f"named_struct('start', int({share}.taken - {start}), 'end', int({share}.size))"
        untaken = f"if({share}.taken - {start} < {share}.size, array({rest}), NULL)"
        copies = with_columns(copies, text=remove_word_spans("text", untaken))
    return copies.drop(key, share, start)
