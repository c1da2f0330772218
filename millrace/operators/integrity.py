"""Document integrity checks: reconciliation, id collisions, id variants and dangling references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import identifier, literal, named_struct
from millrace.functions.unicode_text import normalize_text
from millrace.mapping import IndexSpec
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.joins import LookupTable
from millrace.operators.validation import classify
from millrace.operators.versions import MESSAGE_ORDER, RECENCY, latest_per_id
from millrace.storage import checkpoint


class ForeignKey(NamedTuple):
    """A reference from the field at ``path`` in the ``source`` index to document ids in ``target``."""

    source: IndexSpec
    path: str
    target: IndexSpec


def diff_documents(
    expected_df: DataFrame, stored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ids whose expected and stored documents differ, with each side's ``columns`` as a struct.

    ``state`` is 'missing' (only expected), 'orphan' (only stored) or 'stale', in which case
    ``differing_fields`` lists the columns that differ.
    """
    quoted_columns = [identifier(column) for column in columns]
    struct_expr = f"struct({', '.join(quoted_columns)})"
    joined_df = expected_df.selectExpr("doc_id", f"{struct_expr} AS expected").join(
        stored_df.selectExpr("doc_id", f"{struct_expr} AS stored"), "doc_id", "full"
    )
    diff_exprs = (
        f"if(expected.{q} <=> stored.{q}, NULL, {literal(column)})"
        for column, q in zip(columns, quoted_columns)
    )
    diff_df = with_columns(
        joined_df.where("NOT expected <=> stored"),
        state="CASE WHEN stored IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan' ELSE 'stale' END",
    )
    return with_columns(
        diff_df,
        differing_fields=f"if(state = 'stale', concat_ws(',', {', '.join(diff_exprs)}), NULL)",
    )


def find_name_collisions(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find lowercased names shared by several documents, and the document kept if that name were the id."""
    named_df = documents.where("name IS NOT NULL").select(
        *by, "name", "doc_id", *MESSAGE_ORDER
    )
    spellings_df = latest_per_id(named_df, key=(*by, "name"), documents="count(*)")
    groups_df = aggregate(
        with_columns(spellings_df, name_id="lower(name)"),
        *by,
        "name_id",
        documents="sum(documents)",
        spellings="count(*)",
        surviving_doc_id=f"max_by(doc_id, {RECENCY})",
    )
    return groups_df.where("documents > 1")


def split_ids(documents: DataFrame) -> DataFrame:
    """Find documents whose ids collide after whitespace and Unicode normalization."""
    clean_id = normalize_text(col("doc_id")).alias("clean_id")
    normalized_df = checkpoint(documents.select("doc_id", *MESSAGE_ORDER, clean_id))
    groups_df = aggregate(
        normalized_df,
        "clean_id",
        group_size="count(*)",
        latest_id=f"max_by(doc_id, {RECENCY})",
    )
    variants_df = (
        LookupTable(groups_df.where("group_size > 1"), "clean_id")
        .attach(normalized_df)
        .where("group_size IS NOT NULL")
    )
    return variants_df.selectExpr(
        "doc_id", "clean_id", "group_size", "doc_id = latest_id AS is_latest"
    )


def dangling_references(
    topics: Mapping[IndexSpec, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find ids that are referenced by current documents but missing from the target index.

    ``was_rejected`` distinguishes rejected ids from ids that were never sent. Each topic is parsed
    once. Sent and referenced ids are matched in one aggregation rather than a join, so a hot key
    is partially aggregated before the shuffle and does not cause skew.
    """
    id_records_df = union_all(
        _extract_ids_and_references(messages, spec, foreign_keys)
        for spec, messages in topics.items()
    )
    reference_count_exprs = (
        named_struct(
            {
                "path": literal(f"{fk.source.name}.{fk.path}"),
                "documents": f"count_if(link = {i})",
            }
        )
        for i, fk in enumerate(foreign_keys)
    )
    ids_df = aggregate(
        id_records_df,
        "target",
        "id",
        is_stored="bool_or(is_stored)",
        links=f"array({', '.join(reference_count_exprs)})",
    )
    missing_df = with_columns(
        ids_df.where("is_stored IS NOT TRUE"), link="explode(links)"
    ).where("link.documents > 0")
    return missing_df.selectExpr(
        "link.path AS reference_path",
        "id AS missing_id",
        "link.documents AS referring_documents",
        "is_stored IS NOT NULL AS was_rejected",
    )


def _extract_ids_and_references(
    messages: DataFrame, spec: IndexSpec, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per id sent to this index, and one per id that its current document references."""

    def id_record_expr(
        target: IndexSpec,
        doc_id: str,
        is_stored: str = "boolean(NULL)",
        fk_index: str = "int(NULL)",
    ) -> str:
        return named_struct(
            {
                "target": literal(target.name),
                "id": doc_id,
                "is_stored": is_stored,
                "link": fk_index,
            }
        )

    fields = DocumentFields(spec.fields, element="doc")
    outgoing_fks = {i: fk for i, fk in enumerate(foreign_keys) if fk.source == spec}
    classified_df = (
        classify(messages, spec)
        .where("doc_id IS NOT NULL")
        .selectExpr(
            "doc_id",
            "reason IS NULL AS is_stored",
            *MESSAGE_ORDER,
            *(
                f"if(reason IS NULL, {fields[fk.path].present}, array()) AS ids_{i}"
                for i, fk in outgoing_fks.items()
            ),
        )
    )
    latest_df = latest_per_id(classified_df, order=("is_stored", *MESSAGE_ORDER))
    reference_exprs = [
        f"array_distinct(transform(ids_{i}, id -> {id_record_expr(fk.target, 'lower(id)', fk_index=str(i))}))"
        for i, fk in outgoing_fks.items()
    ]
    doc_id_expr = f"array({id_record_expr(spec, 'doc_id', is_stored='is_stored')})"
    return latest_df.selectExpr(
        f"inline(concat({', '.join([doc_id_expr, *reference_exprs])}))"
    )
