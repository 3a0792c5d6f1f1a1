"""Fuzz tests: Spark must parse randomly corrupted JSON the same way Python does. All inputs are synthetic."""

import json
import math
import random

from ledgerwind.operators import filings, forecasts, messages, responses
from ledgerwind.schemas import DOUBLE, FILING_RECORD, INT, LONG, LOCATION, TEXT
from tests.odd_tables import NOW, make_filing
from tests.support import frame, collect_sorted

RESPONSE_SCHEMA = "response_id long, cik string, fetched_at timestamp_ntz, status_code int, body string"
FUZZ_VALUES = [
    None,
    True,
    7,
    7.0,
    -0.5,
    2**31,
    1e30,
    "",
    "7",
    "NaN",
    '":1',
    [],
    [None],
    [{}],
    {},
    {"a": [1]},
]
FUZZ_TOKENS = [*'{}[],:"\\ 0-.e\n', "NaN", "null", "Infinity", "\\u00", "é"]
UNPARSEABLE = object()


def fuzz_json(value, count):
    """Yield ``count`` JSON strings of ``value`` with random nodes mutated. Every third also gets a character edit."""
    rng = random.Random(5)

    def mutate(node):
        if rng.random() < 0.05:
            return rng.choice(FUZZ_VALUES)
        if isinstance(node, dict):
            return {
                name: mutate(child)
                for name, child in node.items()
                if rng.random() > 0.02
            }
        return [mutate(element) for element in node] if isinstance(node, list) else node

    for index in range(count):
        text = json.dumps(
            mutate(value), separators=rng.choice([(",", ":"), (", ", ": ")])
        )
        pos = rng.randrange(len(text) + 1)
        yield (
            text[:pos] + rng.choice(["", *FUZZ_TOKENS]) + text[pos + rng.randrange(3) :]
            if index % 3 == 0
            else text
        )


def parse(text, constants=()):
    try:
        return json.loads(text, parse_constant=dict.fromkeys(constants).__getitem__)
    except (ValueError, KeyError):
        return UNPARSEABLE


def get_json_field(value, *path, kind=object):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def coerce_to_type(value, data_type):
    if data_type == TEXT:
        return value if isinstance(value, str) else None
    if type(value) not in (int, float):
        return None
    if data_type == DOUBLE:
        return float(value)
    limit = {INT: 2**31, LONG: 2**63}[data_type]
    return (
        int(value) if -limit <= value < limit and value == math.floor(value) else None
    )


def make_responses_df(spark, bodies):
    return frame(
        spark,
        RESPONSE_SCHEMA,
        [(index, str(index), NOW, 200, body) for index, body in enumerate(bodies)],
    )


def test_message_parsing_matches_python(spark):
    payloads = list(
        fuzz_json(
            [
                make_filing("A", "Assets", 2020, 1.5),
                make_filing("A", "Assets", 2021, math.nan),
            ],
            3000,
        )
    )
    expected_faults, expected_records = [], []
    for index, text in enumerate(payloads):
        batch = parse(text, ["NaN"])
        is_valid = isinstance(batch, list) and all(
            isinstance(record, dict) for record in batch
        )
        expected_faults.append(
            None
            if is_valid
            else (
                "no_value"
                if not text
                else "not_json" if batch is UNPARSEABLE else "not_records"
            )
        )
        for position, record in enumerate(batch if is_valid else []):
            expected_records.append(
                (
                    index,
                    position,
                    *(
                        coerce_to_type(record.get(field.name), field.dataType)
                        for field in FILING_RECORD
                    ),
                )
            )

    messages_df = frame(
        spark,
        "id int, msg_key binary, msg_value binary",
        [(i, None, text.encode()) for i, text in enumerate(payloads)],
    )
    assert (
        collect_sorted(messages.inspect_messages(messages_df), "id", "fault")
        == expected_faults
    )
    assert (
        messages.decode_filings(messages_df, ["id", "position"])
        .orderBy("id", "position")
        .collect()
        == expected_records
    )


def test_forecast_parsing_matches_python(spark):
    location = {
        "latitude": 1.5,
        "longitude": 2,
        "elevation": 3.0,
        "timezone": "GMT",
        "utc_offset_seconds": 0,
    }
    hourly = {
        "time": ["2025-03-01T00:00", "2025-03-01T01:00"],
        "temperature_2m": [1.5, None],
    }
    bodies = list(
        fuzz_json(
            {"hourly": hourly, "hourly_units": {"time": "iso8601"}, **location}, 3000
        )
    )
    expected_records = []
    for index, document in enumerate(map(parse, bodies)):
        times, temperatures = (
            get_json_field(document, "hourly", name, kind=list) for name in hourly
        )
        units = get_json_field(document, "hourly_units", kind=dict)
        if None not in (times, temperatures, units) and len(times) == len(temperatures):
            location_values = [
                coerce_to_type(document.get(field.name), field.dataType)
                for field in LOCATION
            ]
            for position, (time, temperature) in enumerate(zip(times, temperatures)):
                expected_records.append(
                    (
                        index,
                        position,
                        coerce_to_type(time, TEXT),
                        coerce_to_type(temperature, DOUBLE),
                        *location_values,
                    )
                )

    actual_df = forecasts.flatten_forecast(
        responses.parse_forecast_responses(make_responses_df(spark, bodies)),
        ["response_id"],
    )
    assert (
        actual_df.drop("imported_at").orderBy("response_id", "position").collect()
        == expected_records
    )


def test_filing_parsing_matches_python(spark):
    concept = {
        "units": {
            "EUR": [{"val": 1}],
            "USD": [{"val": 2.5, "fy": 2020, "form": "10-K"}, {"val": 3}],
        }
    }
    bodies = list(
        fuzz_json(
            {
                "facts": {
                    "us-gaap": {"Before": concept, "Assets": concept, "After": {}}
                },
                "cik": 1,
            },
            3000,
        )
    )
    expected_counts, expected_records = [], []
    for index, document in enumerate(map(parse, bodies)):
        concepts = get_json_field(document, "facts", "us-gaap", kind=dict)
        expected_counts.append(None if concepts is None else len(concepts))
        for position, fact in enumerate(
            get_json_field(concepts, "Assets", "units", "USD", kind=list) or []
        ):
            numeric_values = coerce_to_type(
                get_json_field(fact, "val"), DOUBLE
            ), coerce_to_type(get_json_field(fact, "fy"), INT)
            expected_records.append(
                (
                    index,
                    position,
                    *numeric_values,
                    get_json_field(fact, "form", kind=str) or "",
                )
            )

    responses_df = make_responses_df(spark, bodies)
    catalog_df = frame(
        spark, "metric string, label string, unit string", [("Assets", "", "USD")]
    )
    assert (
        collect_sorted(
            responses.check_facts_payload(responses_df), "response_id", "concepts"
        )
        == expected_counts
    )
    actual_df = filings.flatten_financials(
        filings.get_latest_documents(responses_df), catalog_df, ["response_id"]
    )
    sorted_df = actual_df.orderBy("response_id", "position")
    assert (
        sorted_df.select(
            "response_id", "position", "value", "fiscal_year", "form_type"
        ).collect()
        == expected_records
    )
