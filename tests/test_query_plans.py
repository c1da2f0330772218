"""Tests for physical plan properties that affect scalability but are not visible in results on small datasets."""

import re

import pytest

from millrace.catalog import COUNTRIES, INDICES
from millrace.concurrency import map_concurrently
from millrace.ingestion import ingest, screened
from millrace.operators import offsets
from millrace.operators.search import range_filter
from millrace.plans import audits, batches, checking, schemas, searching
from millrace.plans.inputs import get_topic
from millrace.runs import Run
from tests.support import assert_rows, records


@pytest.fixture
def data_dir(data_root, many_tasks):
    return str(data_root / "sf0.001")


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        checking.ingest_counts,
        checking.keep_valid,
        searching.range_filter,
        batches.batch_by_count,
        audits.reject_runs,
    ],
)
def test_payload_is_parsed_once_without_python_udfs(spark, data_dir, job):
    plan = get_final_plan(job(spark, data_dir))
    assert plan.count("from_json(MapType") == plan.count("FileScan") == 1
    assert "Python" not in plan and "msg_key" not in plan


def test_versions_are_partially_aggregated_before_single_shuffle(spark, data_dir):
    _, pre_shuffle_plan = get_final_plan(searching.range_filter(spark, data_dir)).split(
        "Exchange "
    )
    assert "partial_max_by" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [
        searching.saved_search_counts,
        searching.saved_search_hits,
        audits.commit_delay,
        audits.consumer_lag,
    ],
)
def test_range_conditions_avoid_nested_loop_and_cartesian_joins(spark, data_dir, job):
    assert not re.search("NestedLoop|Cartesian", get_final_plan(job(spark, data_dir)))


@pytest.mark.parametrize("job", [audits.offset_audit, audits.commit_delay])
def test_offset_jobs_prune_payload_column(spark, data_dir, job):
    assert "payload" not in get_final_plan(job(spark, data_dir))


def test_range_filter_on_compacted_index_is_pushed_down(spark, data_dir, store):
    index = store.index(COUNTRIES)
    ingest(get_topic(data_dir, COUNTRIES).read(spark), index, store, Run("run", 1))
    plan = get_final_plan(
        range_filter(index.read(), COUNTRIES, "population", gte=5).select("doc_id")
    )
    assert "GreaterThanOrEqual(population,5)" in plan and "Exchange" not in plan


def test_concurrent_loads_each_read_cached_validation_results(spark, data_dir, store):
    def reads_cache(spec):
        with screened(
            get_topic(data_dir, spec).read(spark), spec, store, Run("run", 1)
        ) as validated_df:
            return "InMemoryTableScan" in get_final_plan(
                validated_df.where("reason IS NULL").select("doc_id")
            )

    assert all(map_concurrently(spark, reads_cache, INDICES[:3]))


def test_source_column_filter_is_pushed_down_through_parsing(spark, data_dir):
    assert "EqualTo(partition_id,0)" in get_final_plan(
        checking.keep_valid(spark, data_dir).where("partition_id = 0")
    )


@pytest.mark.parametrize("most_pushed", [256, 0])
def test_committed_offset_filter_is_pushed_down(
    spark, data_dir, monkeypatch, most_pushed
):
    monkeypatch.setattr(offsets, "MAX_PUSHED_POSITIONS", most_pushed)
    messages_df = (
        get_topic(data_dir, COUNTRIES).read(spark).select("partition_id", "msg_offset")
    )
    rows = [tuple(row.values()) for row in records(messages_df)]
    committed_offsets = dict(sorted(dict(rows[: len(rows) // 2]).items())[:2])

    unconsumed_df = offsets.filter_unconsumed(
        messages_df,
        spark.createDataFrame(
            committed_offsets.items(), "partition_id long, next_offset long"
        ),
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(msg_offset",
        get_final_plan(unconsumed_df),
    )
    assert_rows(
        unconsumed_df,
        [
            (partition, offset)
            for partition, offset in rows
            if offset >= committed_offsets.get(partition, offset)
        ],
    )


def collect_shuffle_stats(df):
    """Execute ``df`` and return the schema and number of records written for each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    stats_by_node_id = {}
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            stats_by_node_id[node.id()] = (
                node.schema().catalogString(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return stats_by_node_id.values()


def test_batching_shuffles_documents_twice(spark, data_dir):
    enriched_df = checking.add_ingest_metadata(spark, data_dir)
    shuffle_row_counts = [
        row_count
        for schema, row_count in collect_shuffle_stats(enriched_df)
        if "payload" in schema
    ]
    assert (
        sum(row_count > enriched_df.count() / 4 for row_count in shuffle_row_counts)
        == 2
    )


def test_type_inference_does_not_shuffle_payloads(spark, data_dir):
    shuffle_schemas = [
        schema
        for schema, _ in collect_shuffle_stats(
            schemas.infer_field_types(spark, data_dir)
        )
    ]
    assert shuffle_schemas and not re.search(
        "payload|json|text", " ".join(shuffle_schemas)
    )
