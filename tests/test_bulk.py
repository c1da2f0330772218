import io
import json
import socket

import pytest

from millrace.catalog import COUNTRIES
from millrace.operators import delivery_log
from millrace.operators.batching import collect_batches, with_batch_metadata
from millrace.operators.documents import normalize
from millrace.operators.latency import get_timed_attempts
from millrace.operators.validation import keep_valid
from millrace.sinks import bulk
from millrace.sinks.actions import Action
from millrace.sinks.bulk import (
    DeliveryFailed,
    RetryPolicy,
    build_requests,
    record_receipts,
    send_requests,
)
from millrace.sinks.endpoints import (
    FolderEndpoint,
    HttpEndpoint,
    Request,
    FaultInjectingEndpoint,
)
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

REQUEST = Request("batch", first_offset=0, documents=2, body="é\n", attempt=1)
NO_ITEM_ERRORS = [None, None]


@pytest.mark.parametrize(
    ("answers", "errors", "waits"),
    [
        ([NO_ITEM_ERRORS], NO_ITEM_ERRORS, []),
        ([TimeoutError(), [None, "busy"], NO_ITEM_ERRORS], NO_ITEM_ERRORS, [1, 2]),
        ([[None, "refused"]] * 3, [None, "refused"], [1, 2]),
        ([ConnectionError()] * 3, ["unreachable"] * 2, [1, 2]),
        ([[None]] * 3, ["unreachable"] * 2, [1, 2]),
    ],
)
def test_retries_whole_batch_with_backoff(monkeypatch, answers, errors, waits):
    sleep_calls, sent_requests = [], []
    monkeypatch.setattr(bulk, "sleep", sleep_calls.append)

    def fake_send(request):
        sent_requests.append(request)
        if isinstance(answers[len(sent_requests) - 1], OSError):
            raise answers[len(sent_requests) - 1]
        return answers[len(sent_requests) - 1]

    assert RetryPolicy().send(fake_send, REQUEST)[:2] == (len(answers), errors)
    assert sent_requests == [
        REQUEST._replace(attempt=attempt) for attempt in range(1, len(answers) + 1)
    ]
    assert sleep_calls == waits


def make_requests(spark, rows, batch_size, action=Action.INDEX):
    valid_df = normalize(keep_valid(make_topic_df(spark, rows), COUNTRIES))
    items_df = valid_df.select(
        "partition_id", "msg_offset", "msg_ts", "topic", "doc_id", "document"
    )
    return build_requests(
        with_batch_metadata(collect_batches(items_df, batch_size), "run", 1),
        "countries",
        action,
    )


def test_external_version_encodes_timestamp_then_partition(spark):
    (request,) = records(
        make_requests(
            spark,
            [make_message(country("Peru"), 0, partition=3)],
            5,
            Action.VERSIONED_INDEX,
        )
    )
    version = {
        "version": model.to_epoch_ms(START) * 1000 * 2048 + 3,
        "version_type": "external_gte",
    }
    assert json.loads(request["body"].split("\n")[0]) == {
        "index": {"_index": "countries", "_id": "peru"} | version
    }


@pytest.mark.parametrize("backwards", [False, True])
def test_keep_latest_breaks_timestamp_ties_regardless_of_send_order(
    spark, tmp_path, backwards
):
    positions = [(9, 0, 5), (2, 1, 5), (3, 1, 5), (4, 1, 4)]
    rows = [
        make_message(country('"order":[\n', offset), offset, partition, at_ms)
        for offset, partition, at_ms in positions
    ]
    endpoint = FolderEndpoint((tmp_path / "the endpoint").as_uri())
    with endpoint.connect() as send:
        for row in sorted(
            records(make_requests(spark, rows, 1, Action.KEEP_LATEST)),
            key=str,
            reverse=backwards,
        ):
            send(Request(row["batch_id"], row["batch_first_offset"], 1, row["body"]))
    (stored,) = records(endpoint.documents(spark))
    assert (
        stored["doc_id"],
        stored["msg_offset"],
        json.loads(stored["document"])["population"],
    ) == ('"order":[\n', 3, 3)


def test_receipts_work_with_delivery_log_operators(spark, store, tmp_path):
    payloads = [
        country("A"),
        country("B", 2**63),
        country("C"),
        country("D"),
        country("E"),
        country("F"),
        country("G"),
    ]
    requests_df = make_requests(spark, numbered(payloads), 3)
    endpoint = FaultInjectingEndpoint(
        FolderEndpoint(tmp_path.as_uri()), long_fields=["population"]
    )
    with pytest.raises(DeliveryFailed) as exc_info:
        record_receipts(
            send_requests(requests_df, endpoint, RetryPolicy(delay_ms=0)),
            store,
            "countries",
            "run",
        )

    attempts_df = delivery_log.receipts_to_attempts(exc_info.value.receipts)
    assert_rows(
        delivery_log.count_deliveries(attempts_df), [("countries", 3, 1, 6, 0, 4)]
    )
    assert_rows(
        delivery_log.get_item_errors(attempts_df).select(
            "entry_no", "error_type", "reason"
        ),
        [(2, "bad_value", None)],
    )
    assert_rows(
        delivery_log.get_failed_documents(attempts_df).select("doc_id"),
        [(doc_id,) for doc_id in "bdef"],
    )
    assert_rows(get_timed_attempts(attempts_df).select("documents"), [(3,), (1,)])


class ScriptedServer:
    """Fake socket that returns canned responses, so the real HTTP client can run without a network."""

    def __init__(self, monkeypatch, *responses):
        self.answers = list(responses)
        self.received = b""
        self.connections = []
        self.timeouts = []
        monkeypatch.setattr(socket, "create_connection", self.accept)

    def accept(self, address, timeout, *_):
        self.connections.append((address, timeout))
        return self

    def settimeout(self, seconds):
        self.timeouts.append(seconds)

    def sendall(self, data):
        self.received += data

    def makefile(self, _):
        response = self.answers.pop(0)
        if response is None:
            return io.BytesIO()
        status, body = response
        return io.BytesIO(
            f"HTTP/1.1 {status} Status\r\nContent-Length: {len(body)}\r\n\r\n{body}".encode()
        )

    def setsockopt(self, *_):
        pass

    def close(self):
        pass


def items(*errors):
    return json.dumps(
        {
            "items": [
                {"index": {"error": error} if error else {"status": 201}}
                for error in errors
            ]
        }
    )


def test_http_endpoint_reuses_connection_and_reports_item_errors(monkeypatch):
    mapping_error = {"type": "mapper_parsing_exception", "reason": "no"}
    version_conflict = {"type": "version_conflict_engine_exception"}
    server = ScriptedServer(
        monkeypatch,
        (200, items(None, mapping_error)),
        (200, items(version_conflict, None)),
    )
    with HttpEndpoint(
        "http://search.example:9200/base/", {"X-Tenant": "test"}
    ).connect() as send:
        assert send(REQUEST) == [None, "mapper_parsing_exception: no"]
        assert send(REQUEST) == NO_ITEM_ERRORS

    assert (server.connections, server.timeouts) == (
        [(("search.example", 9200), 5.0)],
        [60.0],
    )
    for fragment in (
        "POST /base/_bulk ",
        "Content-Type: application/x-ndjson",
        "X-Tenant: test",
        "\r\n\r\né\n",
    ):
        assert server.received.decode().count(fragment) == 2


@pytest.mark.parametrize("failure", [None, (503, "busy"), (200, "<html>"), (200, "{}")])
def test_retries_failed_http_request(monkeypatch, failure):
    ScriptedServer(monkeypatch, failure, (200, items(None, None)))
    with HttpEndpoint("http://search.example").connect() as send:
        assert RetryPolicy(delay_ms=0).send(send, REQUEST)[:3] == (
            2,
            NO_ITEM_ERRORS,
            None,
        )


def test_creates_remote_index_only_if_missing(monkeypatch):
    endpoint = HttpEndpoint("http://search.example")
    server_with_index = ScriptedServer(monkeypatch, (200, ""))
    endpoint.create_index(COUNTRIES)
    assert b"PUT" not in server_with_index.received

    server_without_index = ScriptedServer(monkeypatch, (404, ""), (200, "{}"))
    endpoint.create_index(COUNTRIES)
    assert b"PUT /countries " in server_without_index.received
    assert server_without_index.received.endswith(
        json.dumps(COUNTRIES.to_mapping()).encode()
    )

    ScriptedServer(monkeypatch, (404, ""), (403, "forbidden"))
    with pytest.raises(ConnectionError, match="forbidden"):
        endpoint.create_index(COUNTRIES)
