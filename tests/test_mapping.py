import json

import pytest

from millrace.catalog import COUNTRIES, INDICES, LIST_FIELDS, SINGERS, find_mapping
from millrace.mapping import Field, IndexSpec, MappingError
from tests.model import Tables


def test_built_in_indices_match_recorded_mappings(data_root):
    recorded = {
        row["mapping_type"]: row
        for row in Tables(data_root / "sf0.001").table("index_mappings")
    }
    for spec in INDICES:
        name, _, id_field, required, mapping_json = recorded[spec.name].values()
        parsed = IndexSpec.from_mapping(
            name, mapping_json, id_field, required, LIST_FIELDS
        )
        assert (parsed.fields, parsed.requirements) == (spec.fields, spec.requirements)


def test_index_spec_round_trips_through_json_and_mapping_formats():
    assert IndexSpec.from_json(SINGERS.to_json()) == SINGERS
    assert (
        IndexSpec.from_mapping(
            "Singers", json.dumps(SINGERS.to_mapping()), "singerId", (), LIST_FIELDS
        )
        == SINGERS
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        '{"properties": {',
        "[]",
        '{"mappings": {}}',
        '{"properties": {}}',
        '{"properties": ["a"]}',
        '{"properties": {"a": "text"}}',
        '{"properties": {"a": {}}}',
        '{"properties": {"a": {"type": ["text"]}}}',
        '{"properties": {"a": {"type": "nested", "properties": {"b": {"type": "boolean"}}}}}',
        '{"properties": {"a": {"type": "text", "fields": {"b": {"type": "completion"}}}}}',
    ],
)
def test_invalid_mapping_raises_mapping_error(text):
    with pytest.raises(MappingError):
        IndexSpec.from_mapping("bad", text)


def test_id_field_defaults_to_name_unless_explicitly_set():
    default_mapping = (
        '{"properties": {"code": {"type": "keyword"}, "name": {"type": "text"}}}'
    )
    assert IndexSpec.from_mapping("things", default_mapping).id_field == "name"
    explicit_id_mapping = default_mapping.replace(
        '"keyword"', '"keyword", "id_field": true'
    )
    assert IndexSpec.from_mapping("things", explicit_id_mapping).id_field == "code"


def test_colliding_column_names_get_a_suffix():
    spec = IndexSpec(
        "clashing",
        "name",
        tuple(map(Field, ("name", "Name", "doc_id", "msg_ts", "batch_id"))),
    )
    assert spec.columns == ["name", "Name_", "doc_id_", "msg_ts_"]


def test_mappings_are_found_by_name(spark, tmp_path):
    (tmp_path / "Countries_mapping.json").write_text(json.dumps(COUNTRIES.to_mapping()))
    assert (
        find_mapping(spark, "COUNTRIES")
        == find_mapping(spark, "Countries", str(tmp_path))
        == COUNTRIES
    )
    for mapping_dir in (None, str(tmp_path)):
        with pytest.raises(MappingError):
            find_mapping(spark, "planets", mapping_dir)
