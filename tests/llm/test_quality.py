"""Tests for document quality metrics, checked against a Python reference, and for host-level filtering."""

from collections import Counter

from millrace.llm.quality import (
    QUALITY_METRICS,
    drop_low_quality,
    extract_host,
    evaluate_hosts,
    evaluate_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, column, collect_dicts


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark):
    texts = [
        "a a a a",
        "a b a b",
        "a b",
        "x\n\nx\n \n \nx\r\n#<y>|",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 300, 6),
    ]
    half_repeated_text = (
        f"{generate_text(3, 25)} {generate_text(4, 50)} {generate_text(3, 25)}"
    )
    rows = [*enumerate([*texts, half_repeated_text]), *EDGE_CASE_ROWS]
    metrics_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_same_rows(
        metrics_df, [(row[0], *compute_expected_metrics(row[1])) for row in rows]
    )


def test_rejects_low_quality_host_unless_sample_is_small(spark):
    def generate_spam_text(seed):
        return generate_text(seed, 80).replace(" ", "### ")

    good_host_rows = [
        (n, "short" if n % 11 == 0 else generate_text(n, 80), f"good{n % 20}")
        for n in range(600)
    ]
    spam_host_rows = [
        (n, generate_spam_text(n) if n % 5 else generate_text(n, 80), "spam")
        for n in range(1000, 1040)
    ]
    small_host_rows = [
        (2000, "short", "small"),
        (2001, "short", "small"),
        (2002, generate_text(2002, 80), "small"),
    ]
    null_host_rows = [
        (3000, generate_text(3000, 80), None),
        *((n, "short", None) for n in range(3001, 3030)),
    ]
    docs_df = documents(
        spark, good_host_rows + spam_host_rows + small_host_rows + null_host_rows
    )
    filtered_df = drop_low_quality(docs_df)
    assert column(filtered_df, "doc_id") == [n for n in range(600) if n % 11] + [
        2002,
        3000,
    ]
    assert_columns_preserved(filtered_df, docs_df)


def test_noisy_host_failure_rates_shrink_to_global_rate(spark):
    failures_df = spark.range(20_000).selectExpr(
        "string(id % 1000) AS host", "pmod(hash(id), 10) < 3 AS failed"
    )
    host_stats = collect_dicts(evaluate_hosts(failures_df))
    assert any(row["n_failed"] > row["n"] / 2 for row in host_stats)
    assert all(
        0.25 < row["host_failure_rate"] < 0.36 and not row["host_rejected"]
        for row in host_stats
    )


def test_typical_hosts_are_not_rejected_in_low_quality_corpus(spark):
    failures_df = spark.range(3000).selectExpr(
        "string(id % 3) AS host", "id % 3 = 0 OR id % 10 < 7 AS failed"
    )
    assert column(evaluate_hosts(failures_df).filter("host_rejected"), "host") == ["0"]


def test_extracts_host_from_url(spark):
    urls_df = spark.createDataFrame(
        [("https://WWW.Example.com:80/a?b",), ("not a url",), (None,)], "url STRING"
    )
    assert_same_rows(
        urls_df.select(extract_host("url")), [("example.com",), (None,), (None,)]
    )


def test_empty_input_returns_empty_report(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
