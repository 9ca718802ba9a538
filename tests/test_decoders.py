"""Tests for the payload decoding rules. All payloads are synthetic, and many are intentionally malformed."""

import json
import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from millrace.operators.decoding import decode_text
from millrace.operators.documents import (
    IndexMapping,
    validate_documents,
    index_documents,
)
from millrace.operators.metrics import split_by_time_validity, to_metric_rows
from millrace.operators.nested import explode_nested_values
from millrace.operators.points import (
    validate_points,
    to_deliverable_points,
    explode_fields,
    merge_writes,
    to_points,
    with_line_protocol,
)
from millrace.operators.records import decode_records, encode_records
from millrace.operators.reports import (
    validate_samples,
    to_flat_records,
    flatten_reports,
)
from millrace.schemas import DEVICE_READING_SCHEMA, FLAT_METRIC_SCHEMA
from tests.plain.reports import as_decimal
from tests.support import (
    START_MS,
    assert_same_rows,
    column,
    events,
    make_flat_samples,
    collect_tuples,
)


def collect_in_offset_order(df, *columns):
    return [
        row[1:]
        for row in sorted(
            df.select("event_offset", *columns).collect(), key=lambda row: row[0]
        )
    ]


def test_top_level_values_map_to_timestamp_tags_and_fields(spark):
    cases = {
        '{"t":1000,"id":"a","v":2,"ok":true}': (
            1000,
            {"id": "a"},
            {"v": 2.0},
            {"ok": True},
        ),
        '{"t":1,"timestamp":2,"Timestamp":3}': (3, {}, {}, {}),
        '{"Timestamp":3,"timestamp":2,"t":1}': (1, {}, {}, {}),
        '{"t":1,"timestamp":2,"t":3}': (2, {}, {}, {}),
        '{"t":5,"timestamp":"2024-01-01"}': (5, {"timestamp": "2024-01-01"}, {}, {}),
        '{"t":true,"T":7}': (START_MS, {}, {"T": 7.0}, {"t": True}),
        '{"t":-1999.9,"v":1e3}': (-1999, {}, {"v": 1000.0}, {}),
        '{"t":5,"Timestamp":1e30}': (START_MS, {}, {}, {}),
        '{"a":"42","b":"true","c":null,"d":[1],"e":{"t":9}}': (
            START_MS,
            {"a": "42", "b": "true"},
            {},
            {},
        ),
        '{"a":1,"b":0,"a":"x"} junk': (START_MS, {"a": "x"}, {"b": 0.0}, {}),
        "[1]": (START_MS, {}, {}, {}),
    }
    malformed_payloads = [
        None,
        "",
        '{"a":',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    points_df = to_points(events(spark, [*cases, *malformed_payloads]), "scope/name")
    assert collect_in_offset_order(
        points_df, "time_ms", "tags", "num_fields", "bool_fields"
    ) == list(cases.values())
    assert set(collect_in_offset_order(points_df, "measurement")) == {("scope/name",)}


def test_rejected_point_gets_first_matching_reason(spark):
    cases = {
        None: "null_payload",
        " ": "malformed",
        '{"":"x"}': "no_fields",
        '{"":1e999}': "infinite_number",
        '{"":1}': "bad_text",
        '{"note":"a\\nb","v":1}': "bad_text",
        '{"a\\nb":"","v":1}': None,
    }
    assert collect_in_offset_order(
        validate_points(events(spark, cases), "m"), "reason"
    ) == [(reason,) for reason in cases.values()]


def test_line_protocol_is_escaped_and_keys_are_sorted_by_code_point(spark):
    payload = r'{"t":1000,"🌡":"x","ｚ":"q:\\","model":"PSU A,2kW","empty":"","v=1":2,"ok":true}'
    (line,) = (
        with_line_protocol(
            to_deliverable_points(events(spark, [payload]), "my plant,${1}")
        )
        .select("line_text")
        .first()
    )
    assert (
        line == r"my\ plant\,${1},model=PSU\ A\,2kW,ｚ=q:\\,🌡=x ok=true,v\=1=2.0 1000"
    )


def test_later_writes_overwrite_only_provided_fields(spark):
    events_df = events(
        spark,
        [
            '{"t":1,"x":"1","y":"2","a":1,"b":2}',
            '{"t":1,"y":"2","x":"1","b":true,"c":4}',
        ],
    )
    merged_df = merge_writes(explode_fields(to_deliverable_points(events_df, "m")))
    assert_same_rows(
        merged_df.select("field_key", "num_value", "bool_value", "write_count"),
        [("a", 1.0, None, 1), ("b", None, True, 2), ("c", 4.0, None, 1)],
    )


def make_nested_json(depth: int, leaf_json: str = '"[{"') -> str:
    return '{"v":1,"a":' * depth + leaf_json + "}" * depth


def test_lone_surrogates_do_not_fail_decoding(spark):
    events_df = events(
        spark, [r'{"v":1,"a":{"?":"\\ud800\ud83c\udf21","\ud800":"x","\udc00":"y"}}']
    )
    assert collect_in_offset_order(validate_points(events_df, "m"), "reason") == [
        (None,)
    ]
    assert_same_rows(
        explode_nested_values(events_df).select("json_path", "text_value"),
        [("/a/?", "\\ud800🌡"), ("/a/\ufffd", "y")],
    )


def test_indexes_document_with_21_million_character_string(spark):
    events_df = events(spark, [json.dumps({"body": "s" * 21_000_000, "id": "a"})])
    assert column(index_documents(events_df, IndexMapping.load()), "id") == ["a"]


def test_trailing_text_is_ignored_for_points_but_rejected_for_documents(spark):
    events_df = events(
        spark,
        [
            '{"v":1} ' + "[" * 1100,
            make_nested_json(600) + "]",
            make_nested_json(600) + " x",
            "42,foo",
            "01",
            "1.",
            "tru",
        ],
    )
    expected_reasons = [
        None,
        None,
        None,
        "no_fields",
        "malformed",
        "malformed",
        "malformed",
    ]
    assert collect_in_offset_order(validate_points(events_df, "m"), "reason") == [
        (reason,) for reason in expected_reasons
    ]
    assert set(column(validate_documents(events_df), "reason")) == {"not_one_object"}


def test_long_keys_and_deeply_nested_values_are_not_truncated(spark):
    key = "k" * 50_001
    events_df = events(
        spark,
        [
            f'{{"{key}":"old","\\u006b{key[1:]}":"new","a":[{{"{key}":true}}]}}',
            make_nested_json(1001),
        ],
    )
    assert collect_in_offset_order(to_points(events_df, "m"), "tags") == [
        ({key: "new"},),
        ({},),
    ]
    expected_paths = [
        f"/a/0/{key}",
        "/a" * 1001,
        *("/a" * depth + "/v" for depth in range(1, 1001)),
    ]
    assert column(explode_nested_values(events_df), "json_path") == sorted(
        expected_paths
    )


def test_negative_zero_preserves_sign(spark):
    events_df = events(
        spark, ['{"t":1,"s":"-0.0","a":-0.0,"b":-0.05,"c":-0.00e1,"d":0.0}']
    )
    assert column(
        with_line_protocol(to_deliverable_points(events_df, "m")), "line_text"
    ) == ["m,s=-0.0 a=-0.0,b=-0.05,c=-0.0,d=0.0 1"]


def test_only_invalid_utf8_is_flagged_as_repaired(spark):
    decoded_df = decode_text(events(spark, [b"a\xffb", "a\ufffdb", None]))
    assert collect_in_offset_order(decoded_df, "event_text", "repaired") == [
        ("a\ufffdb", True),
        ("a\ufffdb", False),
        (None, None),
    ]


def test_decodes_records_with_provided_schema(spark):
    cases = {
        "{}": (True, None, 0, 0.0, False),
        '{"name":1.50,"n":"+12","x":"2.5","on":-3}': (True, "1.50", 12, 2.5, True),
        '{"a":"\\"7","name":2E3,"n":-2.7,"NAME":[],"on":"false"}': (
            True,
            "2E3",
            -2,
            0.0,
            False,
        ),
        '{"n":2147483648}': (False, None, None, None, None),
        '{"n":true}': (False, None, None, None, None),
        '{"on":1.0}': (False, None, None, None, None),
        b'{"name":"\xff"}': (False, None, None, None, None),
    }
    schema = StructType.fromDDL("name STRING, n INT, x DOUBLE, `on` BOOLEAN")
    assert collect_in_offset_order(
        decode_records(events(spark, cases), schema), "is_good", *schema.names
    ) == list(cases.values())


def test_rejects_unsupported_record_field_type(spark):
    with pytest.raises(ValueError, match="day as date"):
        decode_records(events(spark, []), StructType.fromDDL("day DATE"))


def test_document_must_be_single_json_object(spark):
    valid_payloads = ["{}", ' \n{"a":1,"a":2}\r\n']
    invalid_payloads = [
        None,
        "",
        "[{}]",
        "7",
        "{} x",
        "{}{}",
        "{},{}",
        "{},0]",
        "{}]",
        "\ufeff{}",
        "{}\x0c",
    ]
    reasons = collect_in_offset_order(
        validate_documents(events(spark, valid_payloads + invalid_payloads)), "reason"
    )
    assert [reason is None for (reason,) in reasons] == [True] * len(valid_payloads) + [
        False
    ] * len(invalid_payloads)


def test_mapping_is_resolved_by_index_and_type(spark, tmp_path):
    template = {
        "${type_name}": {
            "properties": {"count": {"type": "long"}, "open": {"type": "Boolean"}}
        }
    }
    (tmp_path / "doors.state.json").write_text(json.dumps(template))
    mapping = IndexMapping.load("doors", "state", str(tmp_path))
    documents_df = index_documents(
        events(spark, ['{"count":3,"open":true}', '{"count":"many"}']), mapping
    )
    assert list(mapping.definition) == ["state"]
    assert collect_in_offset_order(documents_df, "count", "open", "unfit") == [
        (3, True, False),
        (None, None, True),
    ]
    with pytest.raises(LookupError, match="doors"):
        IndexMapping.load("doors", "state")


REPORT = {
    "Id": "Poll",
    "remote_addr": "host",
    "MetricValues": [
        None,
        {
            "MetricValue": "4200",
            "Timestamp": "2019-05-28T11:53:55.890999999Z",
            "Oem": {"Acme": {"ContextId": "fan"}},
        },
        {
            "MetricValue": "007F",
            "Timestamp": "soon",
            "Oem": {"Acme": {"ContextID": "slot", "Label": "Slot"}},
        },
    ],
}


def test_flat_records_use_provided_vendor_key_and_rack_label(spark):
    flat_df = to_flat_records(
        flatten_reports(events(spark, [json.dumps(REPORT)]), vendor="Acme"),
        rack_label="r1",
    )
    time_ms = (
        int(datetime(2019, 5, 28, 11, 53, 55, tzinfo=timezone.utc).timestamp()) * 1000
        + 890
    )
    assert (
        flat_df.schema.simpleString()
        == StructType.fromDDL(FLAT_METRIC_SCHEMA).simpleString()
    )
    assert_same_rows(
        flat_df.select(
            "time_ms", "metric_value", "non_numeric_value", "rack_label", "oem.vendor.*"
        ),
        [
            (time_ms, 4200.0, None, "r1", "fan", None),
            (None, None, "007F", "r1", "slot", "Slot"),
        ],
    )


def test_rejects_unreadable_reports_and_samples_without_valid_timestamp(spark):
    validated_df = validate_samples(events(spark, [json.dumps(REPORT), "{}", "{"]))
    assert_same_rows(
        validated_df.select("event_offset", "sample_index", "reason"),
        [(0, 1, None), (0, 2, "no_time"), (2, None, "unreadable")],
    )


def test_split_by_time_validity_accounts_for_every_row(spark):
    timestamps_ms = [-1, 0, 1, 253402300799999, 253402300800000]
    valid_df, invalid_df = split_by_time_validity(
        make_flat_samples(
            spark, [("h", "c", "m", ms - START_MS, 1) for ms in timestamps_ms]
        )
    )
    assert (valid_df.count(), invalid_df.count()) == (2, 3)


def test_metric_values_use_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [
        2e23,
        2.82879384806159e17,
        1e29,
        9.999999999999999e28,
        5e-10,
        -2.5e-9,
        1.0000000005,
        math.inf,
        math.nan,
    ]
    values += [
        float(f"{rng.random():.{rng.randint(1, 17)}f}e{rng.randint(-9, 30)}")
        for _ in range(20_000)
    ]
    metrics_df = to_metric_rows(
        make_flat_samples(
            spark, [("h", "c", repr(value), 0, value) for value in values]
        )
    )
    assert_same_rows(
        metrics_df.select("metric_id", "value"),
        [(repr(value), as_decimal(value)) for value in values],
    )
