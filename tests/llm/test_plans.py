"""End-to-end tests for the built-in corpus queries and the pipeline on a sample dataset."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.llm import plans
from millrace.llm.corpus import materialize
from millrace.llm.jaccard import JaccardJoin
from tests.llm import test_credentials, test_pii
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words
from tests.llm.test_jaccard import compute_expected_links
from tests.llm.test_mixing import compute_expected_targets
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_sharding import assert_contiguous_slots, compute_shard_skew
from tests.support import assert_same_rows, group_by_key, collect_dicts


@pytest.fixture(scope="module")
def rows(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(plan_name, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        return connection.sql(plans.equivalent_sql(plan_name)).fetchall()


@pytest.mark.parametrize("plan", [plans.benchmark_contamination, plans.substring_dedup])
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    assert_same_rows(
        plan(spark, sample_dir), run_reference_sql(plan.__name__, sample_dir)
    )


def test_similar_documents(spark, sample_dir, rows):
    assert_same_rows(
        plans.similar_documents(spark, sample_dir),
        compute_expected_links(rows, JaccardJoin(4, 85)),
    )


def test_host_quality(spark, sample_dir, rows):
    expected_metrics = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows
    ]
    report_df = plans.host_quality(spark, sample_dir).drop("host_failure_rate")
    assert_same_rows(
        report_df, [(*row, not row[-1], False) for row in expected_metrics]
    )


@pytest.mark.parametrize(
    ("plan", "plain"),
    [
        (plans.personal_data, test_pii.plain_base_spans),
        (plans.secret_scan, test_credentials.plain_base_spans),
    ],
)
def test_span_summaries(spark, sample_dir, rows, plan, plain):
    summaries_by_id = {
        row["doc_id"]: row for row in collect_dicts(plan(spark, sample_dir))
    }
    for doc_id, text, _ in rows:
        row, expected_spans = summaries_by_id.pop(doc_id), [
            ":".join(map(str, span)) for span in plain(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        counts_by_kind = Counter(
            {name[2:]: count for name, count in row.items() if name.startswith("n_")}
        )
        assert counts_by_kind == Counter(span.split(":")[0] for span in expected_spans)
        assert not row["spans"] or any(char.isdigit() for char in text)
    assert not summaries_by_id


def test_license_scan(spark, sample_dir, rows):
    notice_counts = {
        doc_id: text.lower().count("all rights reserved") for doc_id, text, _ in rows
    }
    report_rows = collect_dicts(plans.license_scan(spark, sample_dir))
    assert len(report_rows) == len(rows) and any(notice_counts.values())
    assert all(
        row["spans"].count("All-Rights") >= notice_counts[row["doc_id"]]
        for row in report_rows
    )


def test_lattice_likelihood(spark, sample_dir, rows):
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 7 == 2, len(words(text)) + 1, True)
        for doc_id, text, _ in rows
    ]
    scores_df = plans.lattice_likelihood(spark, sample_dir)
    assert_same_rows(
        scores_df.selectExpr("doc_id", "held_out", "n_tokens", "score < 0"), expected
    )


def test_source_mix(spark, sample_dir):
    rows_by_source = group_by_key(
        collect_dicts(plans.source_mix(spark, sample_dir)), lambda row: row["source"]
    )
    selected_word_counts = {
        source: sum(row["taken"] for row in group)
        for source, group in rows_by_source.items()
    }
    targets = compute_expected_targets(
        {
            source: sum(row["size"] for row in group)
            for source, group in rows_by_source.items()
        }
    )
    assert selected_word_counts == pytest.approx(
        targets, abs=plans.TRAINING_MIX.block_words
    )


def test_balanced_shards(spark, sample_dir):
    plan_rows = collect_dicts(plans.balanced_shards(spark, sample_dir))
    assert compute_shard_skew(plan_rows, lambda row: row["size"]) < 0.01
    assert_contiguous_slots(plan_rows)


def test_each_pipeline_stage_transforms_previous_stage_output(spark, sample_dir, rows):
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(
            [
                (row["doc_id"], row["text"], row["source"])
                for row in collect_dicts(docs_df)
            ]
        )
    filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs

    assert Counter(filtered) == Counter(
        row for row in rows + EDGE_CASE_ROWS if not compute_expected_metrics(row[1])[-1]
    )
    component_ids = [
        component_id
        for _, _, component_id, _ in compute_expected_links(
            filtered, JaccardJoin(5, 80)
        )
    ]
    assert Counter(deduplicated) == Counter(
        row
        for row, component_id in zip(filtered, component_ids)
        if row[0] == component_id
    )
    contaminated_ids = {
        row[0]
        for row in run_reference_sql("benchmark_contamination", sample_dir)
        if row[-1]
    }
    assert Counter(decontaminated) == Counter(
        row for row in deduplicated if row[0] not in contaminated_ids
    )
    assert len(rows) > len(filtered) > len(deduplicated) > len(decontaminated)
    assert set(mixed) <= set(decontaminated) and Counter(mixed) <= Counter(
        decontaminated * 2
    )
    words_before, words_after = (
        sum(len(words(text)) for _, text, _ in stage_rows)
        for stage_rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert Counter(sharded) == Counter(mixed)
    assert_contiguous_slots(collect_dicts(docs_df))


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for table in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet").slice(0, 0),
            tmp_path / f"{table}.parquet",
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.isEmpty()
