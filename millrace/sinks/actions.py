"""Build the action and source lines of bulk requests, and compute the index state that they produce."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.quoting import literal, named_struct
from millrace.operators.frames import with_columns_no_pushdown
from millrace.operators.versions import latest_per_id

# An external version packs the message timestamp (microseconds, valid until 2112) and partition ID into 63 bits.
_PARTITION_BITS = 11

# Server-side script. Each document stores its message timestamp, partition and offset in ``_order``.
KEEP_LATEST_SCRIPT = (
    "def held = ctx._source._order; int newer = held == null ? 1 : 0; "
    "for (int i = 0; newer == 0 && i < 3; i++) { newer = Long.compare((long) params.order[i], (long) held[i]); } "
    "if (newer < 0) { ctx.op = 'noop'; } "
    "else { ctx._source.clear(); ctx._source.putAll(params.document); ctx._source._order = params.order; }"
)
_UPSERT = f'{{"scripted_upsert":true,"upsert":{{}},"script":{{"source":"{KEEP_LATEST_SCRIPT}","params":{{"order":'
_CONFLICT_RETRIES = 10

UPDATE_START = '{"update":'


class Action(Enum):
    """The bulk action used to write a document. Requests run in parallel, so they may arrive out of order."""

    # Last write wins.
    INDEX = "index"
    # The server keeps the latest message by timestamp and partition. Messages that tie on both can race.
    VERSIONED_INDEX = "versioned-index"
    # A scripted upsert keeps the latest message by timestamp, partition and offset. Exact, but adds server load.
    KEEP_LATEST = "keep-latest"

    def lines(self, index_name: str, item: str, document: str) -> str:
        """Return SQL for the bulk lines of the struct ``item`` and its ``document``. Requires ``partition_id``."""
        op_type = "index"
        metadata = {"_index": literal(index_name), "_id": f"{item}.doc_id"}
        micros = f"unix_micros({item}.msg_ts)"
        if self is Action.VERSIONED_INDEX:
            time = _clamp_expr(micros, 63 - _PARTITION_BITS)
            partition = _clamp_expr("partition_id", _PARTITION_BITS)
            version = f"shiftleft({time}, {_PARTITION_BITS}) + {partition}"
            metadata |= {"version": version, "version_type": "'external_gte'"}
        elif self is Action.KEEP_LATEST:
            op_type = "update"
            metadata = metadata | {"retry_on_conflict": str(_CONFLICT_RETRIES)}
            position = f"array({micros}, partition_id, {item}.msg_offset)"
            order_json = f"'[' || array_join(CAST({position} AS array<string>), ',', 'null') || ']'"
            document = f"""concat({literal(_UPSERT)}, {order_json}, ',"document":', {document}, '}}}}}}')"""
        return f"concat(to_json({named_struct({op_type: named_struct(metadata)})}), '\\n', {document}, '\\n')"


def extract_id_and_document(action_line: dict, source_line: dict) -> tuple[str, dict]:
    """Return the document ID and document from the parsed lines of any bulk action."""
    if "update" in action_line:
        return action_line["update"]["_id"], source_line["script"]["params"]["document"]
    return action_line["index"]["_id"], source_line


def apply_upserts(updates: DataFrame) -> DataFrame:
    """Return the index state after applying the ``KEEP_LATEST`` actions in ``value``, stripped of ``UPDATE_START``.

    The result has one row per ``index_name`` and ``doc_id``, with the ``document`` and its message
    timestamp, partition and offset.
    """
    # Quotes in IDs are escaped and the document comes last, so the first occurrence of each key belongs to the request.
    complete = updates.where("endswith(value, '}}}') OR endswith(value, '}}}\\n')")
    split = with_columns_no_pushdown(
        complete,
        target="substring_index(value, '\\n', 1)",
        rest=_substring_after_expr("value", '"order":'),
    )
    parsed = with_columns_no_pushdown(
        split, document=_substring_after_expr("rest", '],"document":')
    ).selectExpr(
        f"inline(array({tokens.read('target', '_index string, _id string')})) AS (index_name, doc_id)",
        "try_cast(split(substring(substring_index(rest, ']', 1), 2), ',') AS array<bigint>) AS position",
        "substring(document, 1, length(document) - if(endswith(document, '}'), 3, 4)) AS document",
    )
    versions = parsed.where("doc_id IS NOT NULL").selectExpr(
        "* EXCEPT (position)",
        "timestamp_micros(position[0]) AS msg_ts",
        "position[1] AS partition_id",
        "position[2] AS msg_offset",
    )
    return latest_per_id(versions, key=("index_name", "doc_id"))


def _substring_after_expr(expr: str, delimiter: str) -> str:
    """Return SQL for the text after the first ``delimiter``. Slices by bytes to avoid a pass to count characters."""
    start = f"octet_length(substring_index({expr}, {literal(delimiter)}, 1)) + {len(delimiter.encode()) + 1}"
    return f"string(substring(binary({expr}), {start}))"


def _clamp_expr(expr: str, bits: int) -> str:
    return f"least(greatest({expr}, 0L), {2**bits - 1}L)"
