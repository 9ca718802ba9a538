"""Rule-based quality filtering at the document and host level.

If a host's failure rate is far above the corpus rate, all of its documents are dropped. Raw failure rates would
reject a small host for one bad page, so each rate is shrunk towards a beta prior estimated from all hosts.
Only built-in functions are used, and text metrics are computed map-side, so only counts are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, regexp_replace, try_parse_url

from millrace.functions.text import literal
from millrace.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    materialize,
    anti_join_on_row_key,
    split_words,
)
from millrace.operators.frames import aggregate, compute_once, with_columns
from millrace.operators.joins import join_lookup

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Documents that are too short or too repetitive are dropped individually. Any rule violation counts against the host,
    which is rejected if its smoothed pass rate is below `min_host_yield` times the corpus pass rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[float, float] = (2, 12)
    min_host_yield: float = 0.5
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_strength: tuple[float, float] = (2, 1000)


def extract_host(url: str | Column) -> Column:
    """Return the URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def compute_quality_metrics(
    docs: DataFrame, host: str | Column = "source"
) -> DataFrame:
    """Return `host`, the `QUALITY_METRICS` and `n_lines` for each document.

    `word_chars` counts the code points in words. `n_dup_lines` counts lines that contain a word and duplicate an
    earlier line. `n_repeat_words` counts words covered by a word trigram that occurs more than once in the text.
    """
    tokenized = compute_once(
        select_keyed_texts(docs, host=_to_string_column(host)),
        words=split_words("text"),
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    )
    # Sorting makes identical trigrams adjacent. Sorting hashes with the position packed into the low 32 bits is
    # fastest, and leaves only a few candidates to sort by their actual words.
    trigram = "words[at], get(words, at + 1), get(words, at + 2)"
    sorted_hashes = f"sort_array(transform(words, (word, at) -> shiftleft(bigint(hash({trigram})), 32) + at))"
    is_candidate = " OR ".join(
        f"shiftright(this ^ get(hashed, i {step}), 32) = 0" for step in ("+ 1", "- 1")
    )
    candidates = f"transform(filter(hashed, (this, i) -> {is_candidate}), this -> int(this & {2**32 - 1}))"
    sorted_trigrams = f"sort_array(transform({candidates}, at -> struct(concat_ws(' ', {trigram}) AS gram, at)))"
    repeat_starts = """filter(windows, (this, i) ->
        this.gram = get(windows, i + 1).gram OR this.gram = get(windows, i - 1).gram).at"""
    repeat_positions = f"array_distinct(flatten(transform({repeat_starts}, at -> array(at, at + 1, at + 2))))"
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, {literal(_SYMBOL_PATTERN)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size({repeat_positions})",
        "n_lines": "size(lines)",
    }
    return with_columns(
        with_columns(tokenized, hashed=sorted_hashes), windows=sorted_trigrams
    ).selectExpr(
        *ROW_KEY,
        "host",
        *(f"CAST({sql} AS BIGINT) AS {name}" for name, sql in metric_exprs.items()),
    )


def evaluate_hosts(
    failures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (`host`, `failed`) rows into per-host counts, a smoothed `host_failure_rate` and `host_rejected`."""
    host_counts = materialize(
        aggregate(
            failures.filter("host IS NOT NULL"),
            ["host"],
            n="count(*)",
            n_failed="count_if(failed)",
        )
    )
    mean, strength = _estimate_beta_prior(host_counts, *rules.prior_strength)
    smoothed = with_columns(
        host_counts,
        host_failure_rate=f"(n_failed + {mean * strength!r}d) / (n + {strength!r}d)",
    )
    return with_columns(
        smoothed,
        host_rejected=f"host_failure_rate > {1 - rules.min_host_yield * (1 - mean)!r}d",
    )


def evaluate_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's metrics, `base_failed`, `failed`, host-level results and `kept` flag.

    Null or empty text has no words and fails as too short. Documents with a null host get only document-level checks.
    Each duplicate row counts against its host, and a rate exactly at the threshold is accepted.
    """
    min_length, max_length = rules.mean_word_length
    base_failure = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    other_failures = (
        f"100 * n_symbols > {rules.max_symbols_per_100_words} * n_words",
        f"100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines",
        f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
    )
    checked = with_columns(
        materialize(compute_quality_metrics(docs, host)),
        base_failed=base_failure,
        failed=" OR ".join([base_failure, *other_failures]),
    )
    host_results = evaluate_hosts(checked, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    report = join_lookup(checked, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return with_columns(report, kept="NOT base_failed AND NOT host_rejected")


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that `evaluate_quality` marks as `kept`."""
    return anti_join_on_row_key(
        docs,
        evaluate_quality(docs, host, rules).filter("NOT kept"),
        host=_to_string_column(host),
    )


def _estimate_beta_prior(
    host_counts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Estimate the mean and strength of the beta prior on host rates with Kleinman's weighted method of moments."""
    n_hosts, n_docs, n_failed, sum_squared_counts, weighted_squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n)",
            "sum(n_failed)",
            "sum(pow(n, 2))",
            "sum(pow(n_failed, 2) / n)",
        ).first()
    )
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    scale = variance * (n_docs - sum_squared_counts / n_docs - (n_hosts - 1))
    if scale <= 0:
        return mean, min_strength
    correlation = (
        weighted_squared_rates - n_failed * mean - variance * (n_hosts - 1)
    ) / scale
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, round(min(max(strength, min_strength), max_strength), 6)


def _to_string_column(host: str | Column) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string")
