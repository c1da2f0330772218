"""Test that operators that split large groups match a single-pass result, regardless of split boundaries."""

import random
from collections import Counter

import pytest

from millrace.catalog import COUNTRIES
from millrace.operators import inference, joins, running
from millrace.operators.batching import batch_by_count, batch_by_count_or_timeout
from millrace.operators.frames import with_columns
from millrace.operators.hierarchy import resolve_parent_chains
from millrace.operators.inference import infer_mapping
from millrace.operators.joins import LookupTable
from millrace.operators.profiling import find_hot_ids
from millrace.operators.running import with_rank
from millrace.operators.validation import validate_ids
from millrace.operators.versions import build_version_history, get_storable_versions
from tests import model
from tests.support import (
    START,
    assert_rows,
    country,
    make_message,
    numbered,
    records,
    make_topic_df,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(running, "BLOCK_BITS", 2)


def make_timelines(spark, arrivals):
    rows = [
        make_message(None, offset, partition, arrival_ms)
        for partition, arrival_times in enumerate(arrivals)
        for offset, arrival_ms in enumerate(arrival_times)
    ]
    return make_topic_df(spark, rows + rows[::7]), [
        model.Message(**row) for row in rows
    ]


def test_flush_timers_are_never_cancelled_and_fire_before_simultaneous_arrivals(spark):
    cases = {
        (0, 1, 2, 3, 4, 5, 6): [(5, 4), (2, 3000)],
        (0, 100): [(2, 3000)],
        (0, 10, 20, 30, 40, 2900, 3500): [(5, 40), (1, 3000), (1, 5900)],
        (0, 2000, 4000, 6000): [(2, 3000), (1, 5000), (1, 7000)],
        (0, 3000): [(1, 3000), (1, 6000)],
        (5000, 0): [(2, 8000)],
    }
    batches_df = batch_by_count_or_timeout(make_timelines(spark, cases)[0])
    expected = [
        (partition, *flush)
        for partition, flushes in enumerate(cases.values())
        for flush in flushes
    ]
    assert_rows(
        batches_df.selectExpr(
            "partition_id",
            "messages",
            f"unix_millis(flushed_at) - {model.to_epoch_ms(START)}",
        ),
        expected,
    )


def test_batching_matches_single_buffer_model_on_random_traffic(spark, tiny_blocks):
    rng = random.Random(3)
    arrivals = [
        sorted(rng.choices(range(span), k=300))
        for span in (1, 5, 40, 300, 700, 1000, 2500) * 3
    ]
    arrivals[5][100] = 10**6
    messages_df, messages = make_timelines(spark, arrivals)

    expected = [
        (
            batch_size,
            *batch[0][0].position,
            batch[-1][0].msg_offset,
            len(batch),
            flush_reason,
            sum(flush_ms - arrival_ms for _, arrival_ms in batch),
        )
        for batch_size in (1, 3, 50)
        for flush_reason, flush_ms, batch in model.build_timed_batches(
            messages, batch_size, timeout_ms=7
        )
    ]
    assert_rows(
        batch_by_count_or_timeout(messages_df, (1, 3, 50), timeout_ms=7).drop(
            "flushed_at"
        ),
        expected,
    )

    count_batches_df = batch_by_count(
        messages_df.select("partition_id", "msg_offset"), 11
    )
    expected = [
        (*m.position, batch_no, position_in_batch, len(batch), batch[0].msg_offset)
        for batch_no, batch in model.build_count_batches(messages, 11)
        for position_in_batch, m in enumerate(batch, 1)
    ]
    assert_rows(count_batches_df, expected)


def test_version_history_for_hot_id_spanning_tasks(spark):
    rng = random.Random(4)
    rows = [
        make_message(
            country(rng.choice("AHHHHHHHHMZ"), rng.randrange(2)),
            offset,
            rng.randrange(3),
            rng.randrange(9),
        )
        for offset in range(400)
    ]
    expected = []
    for doc_id, history in model.group_versions_by_id(
        model.classify_message(row, COUNTRIES) for row in rows
    ).items():
        for version, (prev_msg, m, next_msg) in enumerate(
            zip([None, *history], history, [*history[1:], None]), 1
        ):
            expected.append(
                (
                    doc_id,
                    version,
                    m.msg_offset,
                    next_msg and next_msg.msg_ts,
                    bool(prev_msg) and prev_msg.doc == m.doc,
                )
            )

    versions_df = build_version_history(
        get_storable_versions(make_topic_df(spark, rows * 2), COUNTRIES)
    )
    assert_rows(
        versions_df.selectExpr(
            "doc_id", "version", "msg_offset", "valid_to", "change = 'unchanged'"
        ),
        expected,
    )


def test_ranks_are_contiguous_across_partitions(spark):
    ranked_df = with_rank(
        spark.range(1000).selectExpr("id * 37 % 1000 AS value"), "rank", "value"
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert [tuple(row.values()) for row in records(ranked_df)] == [
        (value, value + 1) for value in range(1000)
    ]


def test_join_salts_hot_keys_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lookup = LookupTable(
        spark.range(3000).selectExpr("id AS key", "id * 2 AS value"), "key"
    )
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )

    joined = records(
        with_columns(lookup.attach(skewed_df), task="spark_partition_id()")
    )
    assert sorted(row["id"] for row in joined) == list(range(9000))
    assert all(
        row["value"] == (row["key"] * 2 if row["key"] in range(3000) else None)
        for row in joined
    )
    assert max(Counter(row["task"] for row in joined).values()) < 2500


def test_resolves_deep_parent_chains_and_long_cycles(spark):
    parents = {f"deep-{n}": f"deep-{n - 1}" for n in range(1, 140)} | {"deep-0": None}
    parents |= {f"loop-{n}": f"loop-{(n + 1) % 33}" for n in range(33)} | {
        "into": "loop-5",
        "self": "self",
    }
    parents |= {"orphan": "nobody", "below": "orphan"}
    assert_rows(
        resolve_parent_chains(
            spark.createDataFrame(parents.items(), "doc_id string, parent_id string")
        ),
        model.chains(parents),
    )


def test_finds_hot_ids_when_cardinality_exceeds_sketch_capacity(spark):
    doc_id_expr = """CASE WHEN id % 3 = 0 THEN 'third'
        WHEN id % 600 IN (1, 2, 4) THEN 'just' WHEN id % 600 IN (5, 7) THEN 'below' END"""
    writes_df = spark.range(600_000).selectExpr(
        f"coalesce({doc_id_expr}, string(id)) AS doc_id"
    )
    hot_id_counts = {
        row["doc_id"]: row["approx_writes"]
        for row in records(find_hot_ids(writes_df, 0.005))
    }
    assert hot_id_counts == pytest.approx({"third": 200_000, "just": 3_000}, abs=300)


@pytest.fixture
def passes(monkeypatch):
    """Force parallel type inference passes even on small inputs, and return a list that records each pass."""
    calls = []
    run_pass = inference._settle_in_parallel
    monkeypatch.setattr(inference, "MAX_CLAIMS_WITHOUT_PASS", 0)
    monkeypatch.setattr(
        inference,
        "_settle_in_parallel",
        lambda claims: calls.append(claims) or run_pass(claims),
    )
    return calls


def infer_test_mapping(spark, payloads):
    candidates_df = validate_ids(
        make_topic_df(spark, numbered({"name": "x"} | fields for fields in payloads)),
        COUNTRIES,
    )
    return infer_mapping(with_columns(candidates_df, index_name="'test'"))


def test_long_rejection_chain_resolves_within_two_passes(spark, passes):
    fields_df, results_df = infer_test_mapping(
        spark, [{"f0": 1}, *({f"f{i}": "text", f"f{i + 1}": 1} for i in range(2000))]
    )
    assert_rows(
        results_df.where("reason IS NOT NULL").select("msg_offset"),
        zip(range(1, 2001, 2)),
    )
    expected_types = {"name": "text"} | {
        f"f{i}": "text" if i % 2 else "long" for i in range(2001)
    }
    assert_rows(fields_df.select("field_path", "field_type"), expected_types.items())
    assert len(passes) <= 2


@pytest.mark.usefixtures("passes")
def test_chained_rejections_do_not_set_field_types(spark):
    payloads = [
        {"a": 1},
        {"a": "text", "b": 1},
        {"b": {}},
        {"b": 2, "c": True},
        {"c": "2025-01-01", "a": "12"},
        {"c": False},
        {"d": [1, "text"], "e": True},
        {"d": ["text", 1]},
        {"d": [1, "text"], "e": True},
        {"a": "text", "b": 1},
    ]
    fields_df, results_df = infer_test_mapping(spark, payloads)

    expected_types = {
        "name": "text",
        "a": "long",
        "b": "object",
        "c": "date",
        "d": "text",
        "e": "boolean",
    }
    assert_rows(fields_df.select("field_path", "field_type"), expected_types.items())
    rejected_df = results_df.where("reason IS NOT NULL").select("msg_offset", "detail")
    assert_rows(rejected_df, [(1, "a"), (3, "b"), (5, "c"), (6, "d"), (9, "a, b")])
