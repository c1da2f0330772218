"""Query the delivery log, which has one row per batch delivery attempt.

An attempt succeeds only if the server returns HTTP 200 with no item errors: a single rejected
item fails the whole batch. A batch's state is determined by its highest-numbered attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.functions.quoting import named_struct
from millrace.operators.frames import aggregate, with_columns
from millrace.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_rank,
)
from millrace.operators.versions import latest_per_id

MAX_ATTEMPTS = 3

_HAS_ITEM_ERRORS = (
    "coalesce(exists(entries, entry -> entry.error_type IS NOT NULL), false)"
)


def receipts_to_attempts(receipts: DataFrame) -> DataFrame:
    """Convert per-message receipts to log rows for each batch's last attempt, for use with this module's queries."""
    error_type = "substring_index(error, ': ', 1)"
    reason = f"nullif(substring(error, length({error_type}) + 3), '')"
    entry = named_struct(
        {
            "doc_id": "doc_id",
            "status": "int(NULL)",
            "error_type": error_type,
            "reason": reason,
        }
    )
    batches = aggregate(
        with_columns(
            receipts, attempt="attempts", error="if(request_error IS NULL, error, NULL)"
        ),
        "batch_id",
        "attempt",
        "index_name",
        "sent_at",
        "request_bytes",
        "took_ms",
        http_status="max(if(request_error IS NULL, 200, NULL))",
        entries=f"sort_array(collect_list(struct(msg_offset, {entry} AS entry)))",
    )
    return with_columns(batches, entries="entries.entry")


def get_batch_states(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per batch with its ``state``: 'delivered', 'failed', or 'pending' while retries remain.

    Uses a single aggregation that is insensitive to duplicates and arrival order, so it also supports streaming.
    """
    state = f"""CASE WHEN http_status = 200 AND NOT {_HAS_ITEM_ERRORS} THEN 'delivered'
        WHEN attempt >= {max_attempts} THEN 'failed' ELSE 'pending' END"""
    batches = aggregate(
        with_columns(
            attempts, documents="coalesce(array_size(entries), 0)", state=state
        ),
        "batch_id",
        last="max_by(struct(index_name, documents, state, attempt AS last_attempt), attempt)",
        attempts_logged="size(collect_set(attempt))",
        first_sent_at="min(sent_at)",
        last_sent_at="max(sent_at)",
    )
    return batches.select(
        "batch_id", "last.*", "attempts_logged", "first_sent_at", "last_sent_at"
    )


def count_deliveries(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Count batches, retries, and delivered, failed and pending documents per index."""
    return aggregate(
        get_batch_states(attempts, max_attempts),
        "index_name",
        batches="count(*)",
        bulk_success="sum(if(state = 'delivered', documents, 0))",
        bulk_failures="sum(if(state = 'failed', documents, 0))",
        pending="sum(if(state = 'pending', documents, 0))",
        retries="sum(bigint(last_attempt) - 1)",
    )


def get_item_errors(attempts: DataFrame) -> DataFrame:
    """Return one row per rejected item, with its ``entry_no`` in the request and an ``is_last_attempt`` flag."""
    columns = ("batch_id", "attempt", "index_name", "sent_at", "entries")
    attempts_with_errors = attempts.where(_HAS_ITEM_ERRORS).select(*columns).distinct()
    last_attempts = aggregate(attempts, "batch_id", last_attempt="max(attempt)")
    items = attempts_with_errors.join(last_attempts, "batch_id").selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    )
    return items.where("entry.error_type IS NOT NULL").selectExpr(
        "batch_id",
        "attempt",
        "place + 1 AS entry_no",
        "index_name",
        "sent_at",
        "entry.*",
        "attempt = last_attempt AS is_last_attempt",
    )


def get_failed_documents(attempts: DataFrame) -> DataFrame:
    """Return the document IDs whose latest entry was rejected or in a failed request. Expects a single index."""
    entries = attempts.selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "entry.doc_id",
        "sent_at",
        "batch_id",
        "attempt",
        "place",
        "coalesce(entry.error_type, if(http_status = 200, NULL, 'request_failed')) AS error_type",
    )
    latest = latest_per_id(
        entries.where("doc_id IS NOT NULL"),
        order=("sent_at", "batch_id", "attempt", "place"),
    )
    return latest.where("error_type IS NOT NULL").select(
        "doc_id", "batch_id", "sent_at", "error_type"
    )


def detect_outages(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Find runs of consecutive failed requests, across all indices, in which a batch exhausted its retries.

    Attempts are ranked by time across tasks, then grouped by the number of preceding HTTP 200 responses
    (gaps and islands). Each group holds a run of failures and the response that ends it.
    """
    sort_columns = ("sent_at", "batch_id", "attempt")
    deduplicated = attempts.selectExpr(
        *sort_columns,
        "http_status <=> 200 AS answered",
        "array_size(entries) AS documents",
    ).distinct()
    ranked = with_columns(with_rank(deduplicated, "position", *sort_columns), log="0")
    with_run_ids = with_running_aggregates(
        ranked,
        ["log"],
        "position",
        stretch=RunningAggregate("sum", "if(answered, 1L, NULL)"),
    )
    failed_filter = "FILTER (WHERE NOT answered)"
    exhausted_filter = f"FILTER (WHERE NOT answered AND attempt >= {max_attempts})"
    runs = aggregate(
        with_run_ids,
        "stretch",
        started_at=f"min(sent_at) {failed_filter}",
        last_down_at=f"max(sent_at) {failed_filter}",
        recovered_at="max(sent_at) FILTER (WHERE answered)",
        requests=f"count(*) {failed_filter}",
        batches="count(DISTINCT if(answered, NULL, batch_id))",
        exhausted_requests=f"count(*) {exhausted_filter}",
        failed_documents=f"coalesce(sum(documents) {exhausted_filter}, 0)",
    )
    outages = with_rank(runs.where("exhausted_requests > 0"), "outage_no", "stretch")
    return outages.select("outage_no", *runs.columns[1:])
