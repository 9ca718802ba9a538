"""Generates a small dataset in which almost every row covers an edge case.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists so that ties,
duplicates and boundary cases are common. Each table is skewed, with one hot key holding about a third of its rows.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DAY, HOUR, MINUTE, START_MS

STREAMS = ("point_stream", "reading_stream", "document_stream", "report_stream")

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_TABLE_SCHEMAS = {
    **dict.fromkeys(
        STREAMS,
        dict(
            segment_id=_LONG,
            event_offset=_LONG,
            ingest_ts=_INSTANT,
            payload=pa.binary(),
        ),
    ),
    "stream_cuts": dict(
        stream_name=_TEXT, cut_name=_TEXT, segment_id=_LONG, cut_offset=_LONG
    ),
    "flat_metrics": dict(
        report_id=_TEXT,
        remote_addr=_TEXT,
        time_ms=_LONG,
        metric_id=_TEXT,
        metric_value=pa.float64(),
        non_numeric_value=_TEXT,
        context_id=_TEXT,
        rack_label=_TEXT,
    ),
    "device_readings": dict(
        tag_name=_TEXT,
        device_name=_TEXT,
        device_id=_TEXT,
        register_id=_TEXT,
        reading=_LONG,
        success=pa.bool_(),
        time_ms=_LONG,
        datatype=_TEXT,
        description=_TEXT,
    ),
    "host_racks": dict(remote_addr=_TEXT, rack_label=_TEXT, valid_from=_INSTANT),
    "fan_inspections": dict(
        inspection_id=_LONG,
        remote_addr=_TEXT,
        context_id=_TEXT,
        inspected_ts=_INSTANT,
        worn=pa.bool_(),
    ),
}

# Raw JSON literals, because their exact text representation matters.
_NUMBERS = """0 -0 1 -7 21.9 -2.7 1.50 2e3 1E+2 1e-3 0.1234567896 55 50 1e60 1e999 -1e999 9007199254740993
    9223372036854775807 9223372036854775808 -9223372036854775808 123456789012345678901234567890123456789012
    2e23 1.0""".split()
_STRINGS = [
    *r"""
    "" "a" "A" "42" "+18" "-3" "007" "1.5" "1e3" "1e999" "12f" "NaN" "true" "false" "yes" "null" "a,b=c"
    "q:\\x\\" "\"1.50\"" "line\nbreak" "cr\r" "7\n" "tab\t" "\u00e9" "é" "🌡" "ｚ" "١٢" "{[" "${env:HOME}"
    """.split(),
    '" 41"',
    '"a b"',
]
_OTHER_JSON_VALUES = [
    *"true false null [] {} [1,[2,[3,null]]]".split(),
    '{"t":9,"a/b":{"~":true,"":"x","":"y"}}',
    "[" * 15 + '"deep"' + "]" * 15,
]
_JSON_VALUES = _NUMBERS + _STRINGS + _OTHER_JSON_VALUES
_TIMESTAMP_LITERALS = """
    "2025-03-28T10:00:00Z" "2025-03-28T10:00:00.123456789Z" "2025-03-29T01:30:00+05:30" "2025-03-28T10:00:00"
    "2025-03-28T23:59:59.9999-04:00" "2025-03-28" "2025-02-30T10:00:00Z" "2025-03-28T24:00:00Z" "2025-3-8"
    "1969-12-31T23:59:59.9995Z" "1999-12-31T23:59:59Z" "0001-01-01T00:00:00Z" "2025-03-28t10:00:00z"
    """.split()
_EDGE_CASE_TIMES_MS = [
    0,
    -1500,
    1,
    946684799999,
    946684800000,
    4102444799999,
    4102444800000,
    253402300800000,
    2**63 - 1,
]
_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \r\n",
    b"42",
    b'"ping"',
    b"null",
    b"[1]",
    b"link lost",
    b"\x1f\xff\x00{",
    b"{}",
]


def write_dataset(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write each table as a Parquet file; tables missing from `rows_by_table` are written empty."""
    for name, columns in _TABLE_SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    json_factories = (
        generator.point,
        generator.reading,
        generator.document,
        generator.report,
    )
    streams = {
        name: generator.stream(json_factory)
        for name, json_factory in zip(STREAMS, json_factories)
    }
    return {
        **streams,
        "stream_cuts": [
            cut for name in (*STREAMS, "other_stream") for cut in generator.cuts(name)
        ],
        "flat_metrics": [generator.flat_metric() for _ in range(12_000)],
        "device_readings": [generator.device_reading() for _ in range(5000)],
        "host_racks": [generator.host_rack() for _ in range(25)],
        "fan_inspections": [
            generator.inspection(inspection_id) for inspection_id in range(40)
        ],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def key(self, prefix):
        return self.mostly(
            f"{prefix}{self.randrange(5)}", [f"{prefix}-hot"], share=0.34
        )

    def time_ms(self, step=15 * MINUTE, days=7):
        base_ms = (
            START_MS
            + self.randrange(0, days * DAY, step)
            + self.mostly(0, [-1, 1, 5 * MINUTE])
        )
        return self.mostly(
            base_ms,
            [*_EDGE_CASE_TIMES_MS, base_ms // 1000, base_ms * 1000, base_ms * 10**6],
            share=0.05,
        )

    def json_object(self, pairs, odd_share=0.08):
        """Build a JSON object string, randomly dropping, duplicating and reordering keys and varying value types."""
        pairs = [
            (key, self.mostly(value, _JSON_VALUES, odd_share))
            for key, value in pairs
            if self.random() > 0.05
        ]
        if pairs and self.random() < 0.1:
            pairs.append((self.choice(pairs)[0], self.choice(_JSON_VALUES)))
        self.shuffle(pairs)
        return (
            "{"
            + self.choice([",", ",\r\n "]).join(
                f'"{key}":{value}' for key, value in pairs
            )
            + "}"
        )

    def payload(self, text):
        data = text.encode()
        mutations = [
            data[:-1],
            data + b" trailing",
            data + data,
            data + b",0]",
            b"\n " + data + b"\t\n",
            b"[" + data + b"]",
            data.replace(b'"', b"'"),
            data[:-1] + b",}",
            data[:-1] + b',"x":"\xe9\xe2\x82"}',
            data[:-1] + b',"x":NaN}',
            data[:-1] + b',"x":01}',
        ]
        return self.mostly(data, mutations + _EDGE_CASE_PAYLOADS)

    def stream(self, json_factory, count=900):
        rows = []
        for index in range(count):
            payload = (
                self.choice(rows)[3]
                if rows and self.random() < 0.08
                else self.payload(json_factory())
            )
            ingest_ms = START_MS + (index * 160 // count - self.randrange(3)) * HOUR
            segment_id = self.mostly(self.randrange(1, 6), [0], share=0.34)
            rows.append(
                (
                    segment_id,
                    index * 50_021,
                    ingest_ms * 1000 + self.choice([0, 999]),
                    payload,
                )
            )
        self.shuffle(rows)
        return rows

    def cuts(self, stream_name):
        for ordinal, name in enumerate(
            ("backfill_start", "launch", "backfill_end", "stop"), start=1
        ):
            for segment_id in (*range(ordinal + 1), 99):
                yield stream_name, name, segment_id, (
                    ordinal * 180 + self.randrange(100)
                ) * 50_021

    def point(self):
        pairs = [
            ("site", f'"{self.key("site ")}"'),
            ("v", self.choice(_NUMBERS[:12])),
            ("ok", "true"),
        ]
        for key in self.sample(
            ["timestamp", "t", "Timestamp"], self.choice([0, 1, 1, 1, 2, 3])
        ):
            pairs.append(
                (
                    key,
                    self.mostly(str(self.time_ms(step=6 * HOUR)), _TIMESTAMP_LITERALS),
                )
            )
        edge_case_keys = [
            "",
            "T",
            "a b",
            "a,b",
            "a=b",
            "a\\\\",
            "x\\ny",
            "🌡",
            "ｚ",
            "\\u0076",
            "c.d",
            "io/~",
        ]
        extras = [
            (self.choice(edge_case_keys), self.choice(_JSON_VALUES))
            for _ in range(self.choice([0, 0, 0, 1, 3]))
        ]
        return self.json_object(pairs + extras)

    def reading(self):
        return self.json_object(
            [
                ("tagName", self.choice(['"oven"', '"Oven"'])),
                ("deviceName", self.choice(_STRINGS)),
                ("deviceID", f'"{self.key("dev")}"'),
                ("registerId", self.choice(_NUMBERS)),
                ("value", self.choice(_NUMBERS[:13])),
                ("success", self.choice(["true", "true", "false", "0", "2", '"true"'])),
                ("timestamp", self.time_ms(step=10 * MINUTE, days=1)),
                ("tagname", '"ignored"'),
            ],
            odd_share=0.05,
        )

    def document(self):
        time_ms = self.time_ms(step=10 * MINUTE, days=2)
        t = self.mostly(time_ms, [*_TIMESTAMP_LITERALS, f'"{time_ms}"'], share=0.3)
        v = self.choice(_NUMBERS)
        return self.json_object(
            [
                ("id", f'"{self.key("dev")}"'),
                ("t", t),
                ("v", v),
                ("V", self.choice(_JSON_VALUES)),
            ]
        )

    def report(self):
        def make_sample():
            keys = self.choice(
                [
                    ("ContextID", "Label"),
                    ("ContextId", "DisplayName"),
                    ("ContextID", "ContextId"),
                ]
            )
            vendor = self.json_object(
                [(key, self.choice(['"fan 1"', '"fan,2"'])) for key in keys]
            )
            return self.json_object(
                [
                    (
                        "MetricId",
                        self.choice(['"FanRpm"', '"Health"', '"remote_addr"', '"a=b"']),
                    ),
                    ("MetricValue", self.choice(_NUMBERS + _STRINGS)),
                    (
                        "Timestamp",
                        self.mostly(
                            self.choice(_TIMESTAMP_LITERALS[:3]), _TIMESTAMP_LITERALS
                        ),
                    ),
                    ("Oem", f'{{"Vendor":{vendor}}}'),
                ]
            )

        samples = [
            self.mostly(make_sample(), _JSON_VALUES, share=0.05)
            for _ in range(self.randrange(7))
        ]
        return self.json_object(
            [
                ("Id", '"Poll"'),
                ("Name", self.choice(_STRINGS)),
                ("remote_addr", f'"{self.key("host")}"'),
                ("ReportSequence", self.randrange(200)),
                ("MetricValues", f"[{','.join(samples)}]"),
            ]
        )

    def flat_metric(self):
        value_ranges = {
            "IntakeCelsius": (18, 30),
            "CoreCelsius": (66, 84),
            "FanRpm": (0, 60),
            "OutputWatts": (90, 300),
        }
        metric = self.choice(
            [*value_ranges, *value_ranges, "Health", "Serial", "ModelName", "Firmware"]
        )
        value = (
            self.randint(*value_ranges[metric]) + self.choice([0.0, 0.1])
            if metric in value_ranges
            else None
        )
        edge_case_values = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -0.0,
            5e-10,
            1e-12,
            1234.5678901235,
        ]
        return (
            self.mostly("Poll", [None, ""]),
            self.mostly(self.key("host"), [None, "", "HOST0"], share=0.03),
            self.time_ms(step=HOUR if metric in value_ranges else 15 * MINUTE),
            self.mostly(metric, [None, metric.lower()], share=0.03),
            self.mostly(value, edge_case_values, share=0.03),
            self.mostly(
                None if metric in value_ranges else "Good",
                ["good", "Failed", "", "🌡", "ｚ", None],
            ),
            self.mostly(self.choice(["part/1", "part/2"]), [None, ""], share=0.03),
            self.mostly("rack a", [None, "", "rack b"]),
        )

    def device_reading(self):
        node_id = self.randrange(60)
        device_id, device_name = self.mostly(
            (self.key("dev"), self.choice([None, ""])),
            [
                (f"id{node_id}", f"id{node_id + self.randrange(2)}"),
                (None, "x"),
                ("", "x"),
                ("🌡", "y"),
                ("ｚ", "y"),
            ],
        )
        return (
            self.mostly(
                self.choice(["parts_total", "oven"]),
                [None, "parts_TOTAL", "_total"],
                share=0.05,
            ),
            device_name,
            device_id,
            self.choice([None, "R1"]),
            self.mostly(7, [0, -3, 12, 2**53 + 1, 2**63 - 1, -(2**63)]),
            self.random() < 0.6,
            self.time_ms(days=3),
            self.choice([None, "", "uint32"]),
            self.choice(['a "b" \\ /', "\x00\x1f\x7f\b\f\n\r\t", "é🌡\u2028"]),
        )

    def host_rack(self):
        valid_from = (
            START_MS + DAY + self.choice([-400 * DAY, 10 * HOUR, 20 * HOUR, 9 * DAY])
        ) * 1000
        return (
            self.mostly(self.key("host"), [None]),
            self.choice([None, "rack a", "rack b", "🌡", "ｚ"]),
            self.mostly(valid_from, [None, valid_from + 1], share=0.3),
        )

    def inspection(self, inspection_id):
        inspected_ts = self.choice([None, START_MS * 1000, (START_MS + DAY) * 1000])
        fan_key = (
            self.mostly(self.key("host"), [None]),
            self.choice(["part/1", "part/2", None]),
        )
        return inspection_id, *fan_key, inspected_ts, self.choice([None, True, False])
