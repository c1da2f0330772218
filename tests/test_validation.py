from millrace.catalog import COUNTRIES
from millrace.operators.validation import classify, validate
from tests.support import country, numbered, records, make_topic_df

VALID_COUNTRY_JSON = '{"name":"A","capital":"B","population":1}'

# Synthetic payloads with their expected rejection reason, detail and stored population.
VALIDATION_CASES = [
    (VALID_COUNTRY_JSON, None, None, 1),
    (' { "population" : 1 , "capital":"", "n\\u0061me":"A" } ', None, None, 1),
    (VALID_COUNTRY_JSON + " and more", None, None, 1),
    ('{"name":1,"name":"Z","capital":"B","population":1}', None, None, 1),
    (VALID_COUNTRY_JSON.replace("1", "1.9"), None, None, 1),
    (VALID_COUNTRY_JSON.replace("1", "-5.9"), None, None, -5),
    (VALID_COUNTRY_JSON.replace("1", "1e3"), None, None, 1000),
    (country("A", 2**63 - 1), None, None, 2**63 - 1),
    (country("é" * 256), None, None, 1),
    (None, "malformed", None, None),
    (" ", "malformed", None, None),
    (VALID_COUNTRY_JSON[:-1], "malformed", None, None),
    (VALID_COUNTRY_JSON.replace('"', "'"), "malformed", None, None),
    (VALID_COUNTRY_JSON.replace("1", "1,"), "malformed", None, None),
    (VALID_COUNTRY_JSON.replace("1", "NaN"), "malformed", None, None),
    (VALID_COUNTRY_JSON.replace("1", "007"), "malformed", None, None),
    ("\ufeff" + VALID_COUNTRY_JSON, "malformed", None, None),
    *(
        (text, "not_object", None, None)
        for text in ("null", "42", '"x"', f"[{VALID_COUNTRY_JSON}]")
    ),
    ('{"z":1,"name":"A","a":2,"z":null}', "unknown_fields", "z, a", None),
    (VALID_COUNTRY_JSON.replace("name", "Name"), "unknown_fields", "Name", None),
    (country("A") | {"batch_id": "x"}, "unknown_fields", "batch_id", None),
    ("{}", "required_field", "name", None),
    (country(7), "required_field", "name", None),
    (
        '{"name":"A","name":null,"capital":"B","population":1}',
        "required_field",
        "name",
        None,
    ),
    (country("A", capital=["B"]), "required_field", "capital", None),
    *(
        (country("A", value), "required_field", "population", None)
        for value in ("12", "12|", None, True, [1])
    ),
    (country("", 2**63), "empty_id", None, None),
    (country("é" * 257), "id_too_long", None, None),
    (country("A", 2**63), "mapping_error", "population", None),
]


def test_classify_reports_first_failed_check_as_reason(spark):
    results = records(
        classify(
            make_topic_df(spark, numbered(case[0] for case in VALIDATION_CASES)),
            COUNTRIES,
        )
    )
    for (payload, *expected), row in zip(VALIDATION_CASES, results, strict=True):
        assert [
            row["reason"],
            row["detail"],
            None if row["reason"] else row["doc"]["population"],
        ] == expected, payload


def test_validate_does_not_enforce_index_constraints(spark):
    messages_df = make_topic_df(
        spark, numbered([country(""), country("A", 2**63), country("A", "1")])
    )
    assert [row["status"] for row in records(validate(messages_df, COUNTRIES))] == [
        "valid",
        "valid",
        "invalid_schema",
    ]


def test_doc_ids_use_full_unicode_lowercasing_without_other_normalization(spark):
    expected_ids_by_name = {
        "JAPAN ": "japan ",
        "ΟΔΟΣ": "οδος",
        "İl": "i\u0307l",
        "E\u0301": "e\u0301",
        "𐐀": "𐐨",
    }
    results = records(
        validate(
            make_topic_df(spark, numbered(map(country, expected_ids_by_name))),
            COUNTRIES,
        )
    )
    assert [row["doc_id"] for row in results] == list(expected_ids_by_name.values())


def test_classification_does_not_depend_on_ansi_mode(spark, settings):
    def classify_cases():
        return records(
            classify(
                make_topic_df(spark, numbered(case[0] for case in VALIDATION_CASES)),
                COUNTRIES,
            )
        )

    ansi_results = classify_cases()
    settings({"spark.sql.ansi.enabled": "false"})
    assert classify_cases() == ansi_results
