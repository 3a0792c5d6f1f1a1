"""Small edge-case datasets. All names, figures and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerwind.functions.times import SECONDS_PER_HOUR, datetime_to_epoch_seconds
from ledgerwind.operators.growth import HEADLINE_METRICS

REVENUE, NET_INCOME = HEADLINE_METRICS.values()
NOW = datetime(2025, 3, 29)
# This time falls in the DST gap in New York, the time zone of the test session.
IN_DST_GAP = datetime(2025, 3, 9, 2, 30, 9, 250000)
INVALID_DOCUMENTS = [
    None,
    "",
    " ",
    "<html>é</html>",
    '{"a": {"b": 1',
    '{"a": 1} {"a": 2}',
    "[{}]",
    "null",
    "7",
    "{'a': 1}",
]
INVALID_BATCHES = [
    None,
    b"",
    b"ping",
    b'[{"a": 1}',
    b"[] []",
    b"\xff\xfe[]",
    b'["\xc3"]',
    b"{}",
    b"[1]",
    b"[{}, null]",
    b"null",
]


def write(tables: dict[str, list], output_dir: Path, like: str) -> str:
    """Write rows (tuples or dicts) to Parquet, using the schemas of the datasets in the ``like`` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_datasets() -> dict[str, list]:
    """Return the rows of every dataset, keyed by dataset name."""
    rng = random.Random(7)
    return {
        "concept_catalog": [
            (REVENUE, "Revenue", "USD"),
            (NET_INCOME, "Net Income", "USD"),
            ("Unused", "Unused", "USD"),
        ],
        "watchlist": [
            (ticker, date(2024, 1, 1))
            for ticker in ("AAA", "AAA", "aaa", " AAA ", "BBB", "CCC", "low", "ZZZ", "")
        ],
        "directory_pages": _directory_pages(),
        "facts_responses": _facts_responses(),
        "financial_messages": _financial_messages(),
        "raw_financials": _raw_financials(rng),
        "locations": [
            (location_id, None, -12.25, 40.0) for location_id in (1, 2, 3, 9)
        ],
        "forecast_responses": _forecast_responses(),
        "weather_messages": _weather_messages(),
        "raw_weather": _raw_weather(rng),
        "task_events": _task_events(rng),
        "table_probes": _table_probes(rng),
        "weather_load": _weather_load(rng),
    }


def build_datasets_with_extremes() -> dict[str, list]:
    """Return every dataset, with extra rows holding the minimum and maximum values of their types."""
    tables = build_datasets()
    extremes = [(-(2**63), -1.7e308, datetime.min), (2**63 - 1, 1.7e308, datetime.max)]
    for index, (long_val, double_val, time) in enumerate(extremes):
        year, hour = (
            long_val >> 32,
            datetime_to_epoch_seconds(NOW) + index * SECONDS_PER_HOUR,
        )
        tables["raw_financials"] += [
            make_filing("CCC", metric, 2030 + index, value, fiscal_year=year)
            for metric, value in [(REVENUE, "5e-324"), (NET_INCOME, str(double_val))]
        ]
        tables["raw_weather"] += [
            (
                3,
                ts,
                double_val,
                double_val,
                double_val,
                double_val,
                "\0",
                long_val,
                long_val,
            )
            for ts in (long_val, hour)
        ]
        tables["task_events"].append((long_val, time, "", "", "failure", year, "\0"))
        tables["table_probes"].append(
            (long_val, NOW + timedelta(days=index), "", "weather", long_val, time)
        )
    tables["financial_messages"].append(
        (999, 0, "filings", datetime.max, b"\xff", _encode_batch(history("AAA")))
    )
    tables["weather_messages"].append(
        (
            999,
            0,
            "forecasts",
            datetime.min,
            -1,
            b"",
            _encode_batch([make_forecast_record("9999-12-31T23:59")]),
        )
    )
    return tables


def make_filing(
    ticker: str | None,
    metric: str | None,
    year: int,
    value: object,
    **overrides: object,
) -> dict:
    """Build a valid annual filing record, then apply ``overrides``."""
    return {
        "ticker": ticker,
        "cik": "42",
        "entity_name": 'Société "A"',
        "metric": metric,
        "label": "Label",
        "period_end": f"{year}-12-31",
        "value": value,
        "filed_date": f"{year + 1}-02-01",
        "form_type": "10-K",
        "fiscal_year": year,
        "fiscal_period": "FY",
        "frame": f"CY{year}",
        **overrides,
    }


def history(ticker: str, scale: float = 1.0) -> list[dict]:
    """Build four years of valid revenue and net income filings."""
    years = range(2019, 2023)
    return [
        make_filing(ticker, metric, year, scale * (year - 2000) ** 2 + 1)
        for metric in (REVENUE, NET_INCOME)
        for year in years
    ]


def make_forecast_record(
    time: object, temperature: object = 50.0, **overrides: object
) -> dict:
    """Build a valid forecast record, then apply ``overrides``."""
    location = {
        "latitude": -12.25,
        "longitude": 40,
        "elevation": 12.5,
        "timezone": "GMT",
        "utc_offset_seconds": 0,
    }
    return {
        "time": time,
        "temperature_2m": temperature,
        **location,
        "imported_at": "2025-03-28T10:00:00.9",
        **overrides,
    }


def _directory_pages() -> list[tuple]:
    def make_page(*entries: object) -> str:
        records = [
            (
                {"ticker": entry[0], "cik_str": entry[1]}
                if isinstance(entry, tuple)
                else entry
            )
            for entry in entries
        ]
        return json.dumps(
            {str(100 - position): entry for position, entry in enumerate(records)}
        )

    chained_entries = [
        (f"T{i}", 500 + (i + step) * 7 % 40) for i in range(39) for step in (0, 1)
    ]
    pages = [
        (
            1,
            NOW + timedelta(hours=1),
            make_page(("AAA", 1), ("AAA", 42), ("low", 3), ("CCC", 123456789012)),
        ),
        (
            2,
            NOW,
            make_page(
                ("AAA", 2),
                ("BBB", 5),
                ("BAD", "6"),
                (7, 7),
                ("HALF", 7.5),
                (None, 8),
                {},
                None,
                [],
                "text",
            ),
        ),
        (3, NOW, make_page(("BBB", 43), *chained_entries)),
        (4, NOW, "{}"),
    ]
    return pages + [
        (10 + index, NOW, body) for index, body in enumerate(INVALID_DOCUMENTS)
    ]


def _facts_responses() -> list[tuple]:
    def make_facts(scale: int) -> list[dict]:
        return [
            {
                "end": f"{year}-12-31",
                "val": scale * (year - 2015),
                "filed": f"{year + 1}-02-01",
                "form": "10-K",
                "fy": year,
                "fp": "FY",
            }
            for year in (2019, 2020, 2022, 2022)
        ]

    malformed_facts = [
        {"form": "10-K"},
        {"form": "10-K", "val": "12", "fy": "2020", "end": 20201231},
        {"form": "10-K/A", "fy": 2020.5},
        {},
    ]
    concepts = {
        REVENUE: {
            "units": {"USD": make_facts(100) + malformed_facts, "EUR": make_facts(1)}
        },
        "NoUnits": {"label": "x"},
        "NotAnObject": 3,
        "NotAList": {"units": {"USD": "none", "shares": []}},
        NET_INCOME: {"units": {"USD": make_facts(-7)}},
    }
    valid_payload = {
        "cik": 42,
        "entityName": 'Line\nbreak "A" \\ 株式会社 😀',
        "facts": {"dei": concepts, "us-gaap": concepts},
    }
    responses = [
        ("0000000042", 200, json.dumps({**valid_payload, "entityName": "Superseded"})),
        ("0000000042", 200, json.dumps(valid_payload, indent=1).replace("\n", "\r\n")),
        ("0000000042", 503, json.dumps(valid_payload)),
        ("0000000042", None, None),
        ("0000000042", 429, "😀" * 300),
        (
            "0000000043",
            200,
            json.dumps(
                {
                    "cik": 43,
                    "entityName": None,
                    "facts": {"us-gaap": {REVENUE: concepts[REVENUE]}},
                }
            ),
        ),
        ("0000000044", 200, '{"cik": 44, "reason": null, "facts": {"us-gaap": {}}}'),
        *(
            ("0000000042", 200, body)
            for body in (
                '{"facts": []}',
                '{"Facts": {}}',
                '{"facts": {"us-gaap": 1}}',
                '{"reason": 0}',
            )
        ),
        *(("123456789012", 200, body) for body in INVALID_DOCUMENTS),
    ]
    gaps_micros = [0, 125_000, 124_999, 0, 750_000, 1, 1_000_000, 999_999]
    rows, time = [], IN_DST_GAP
    for index, (cik, status, body) in enumerate(responses):
        time += timedelta(microseconds=gaps_micros[index % len(gaps_micros)])
        content_type = {
            0: None,
            5: "text/plain",
            6: "Application/JSON; charset=UTF-8",
        }.get(index, "application/json")
        rows.append(
            (index, f"run:{index // 12}+00:00", cik, time, status, content_type, body)
        )
    return rows


def _encode_batch(records: list) -> bytes:
    return json.dumps(records, ensure_ascii=False).encode()


def _financial_messages() -> list[tuple]:
    edge_cases = [
        make_filing("AAA", "Assets", 2020, nan, label='NaN, said the \\" NaN'),
        make_filing(
            "AAA", "Assets", 2021, "12", cik=42, fiscal_year=2021.0, extra={"deep": [1]}
        ),
        make_filing(
            "AAA", "Assets", 2022, 1e15, period_end="", fiscal_year=2022.5, frame=True
        ),
        make_filing(None, "Assets", 2022, 1),
        {},
    ]
    messages = [
        (0, b"empty", b"[]"),
        (1, b"monday", _encode_batch(history("AAA") + history("BBB"))),
        (1, b"monday again", _encode_batch(history("AAA", 2)[1:] + edge_cases)),
        (25, b"tuesday", _encode_batch(history("AAA", 3) + edge_cases[:1])),
        (26, b"monday", _encode_batch(history("NEW"))),
        (27, None, _encode_batch(history("BBB", 4))),
        (28, b"tuesday again", _encode_batch(history("AAA", 3) + edge_cases)),
        (
            29,
            b"tuesday",
            _encode_batch(
                [{**record, "filed_date": "2025-01-01"} for record in history("BBB", 5)]
            ),
        ),
        *((30, b"broken", value) for value in INVALID_BATCHES),
    ]
    rows = [
        (3 * index, index % 2, "filings", NOW + timedelta(hours=hour), key, value)
        for index, (hour, key, value) in enumerate(messages)
    ]
    return rows + rows[1:4] + rows[-1:]


def _raw_financials(rng: random.Random) -> list[dict]:
    values = [
        "0",
        "-10",
        "5",
        " 1.5E+09 ",
        "1005000000",
        "-4000",
        ".5",
        "7.",
        "1e999",
        "NaN",
        "1,250",
        "(4)",
        "1d",
        "",
        None,
    ]
    dates = [
        None,
        "",
        "2021",
        "2023-6-30",
        "2022-02-30",
        "0001-01-01",
        "1970-01-01",
        "2204-01-01",
        "2021-12-31\n",
    ]
    rows = [
        {**record, "value": str(record["value"])}
        for record in history("CCC") + history("off the list")
    ]
    for _ in range(500):
        ticker = rng.choice(["AAA", "AAA", "aaa", "BBB", "", "é", "😀", None])
        metric = rng.choice(
            [
                REVENUE,
                REVENUE,
                NET_INCOME,
                NET_INCOME,
                NET_INCOME.lower(),
                "Assets",
                None,
            ]
        )
        value = rng.choice(values + [str(rng.randrange(-9, 99))] * 20)
        candidate_overrides = {
            "period_end": rng.choice(dates),
            "filed_date": rng.choice([*dates, "2024-05-05", "2025-03-22"]),
            "frame": rng.choice([None, "", "CY2020Q4", "Ａ", "😀"]),
            "fiscal_year": rng.choice([None, 2021, 2024]),
            "fiscal_period": rng.choice([None, "Q1", "fy"]),
            "cik": rng.choice([None, "0000000042"]),
            "entity_name": rng.choice([None, "Renamed"]),
        }
        overrides = {
            name: override
            for name, override in candidate_overrides.items()
            if rng.random() < 0.15
        }
        rows.append(
            make_filing(
                ticker,
                metric,
                rng.choice([2015, 2018, 2019, 2020, 2021]),
                value,
                **overrides,
            )
        )
    return rows + rows[20:60]


def _forecast_responses() -> list[tuple]:
    def make_body(times: object, temperatures: object, **overrides: object) -> str:
        location = {
            "latitude": 1.5,
            "longitude": -2,
            "elevation": 3.0,
            "timezone": "GMT",
            "utc_offset_seconds": 3600,
        }
        return json.dumps(
            {
                **location,
                "hourly_units": {},
                "hourly": {"time": times, "temperature_2m": temperatures},
                **overrides,
            }
        )

    times = [
        "2025-03-09T02:00",
        "2025-03-09T02:00:00",
        "2025-03-28T23:00",
        "2025-03-29T00:00",
        "2025-02-30T00:00",
        None,
        5,
    ]
    responses = [
        (1, 0, make_body([], [])),
        (1, 0, make_body(["never"], [1])),
        (1, 1, make_body(times, [None, 7, "8", 9.5, 1, 2, 3])),
        (1, 1, make_body(["2025-03-10T05:00"], [1])),
        (
            1,
            30,
            make_body(
                times[:3] + ["2025-03-11T00:00"],
                [4, 3, 2, 1],
                latitude="north",
                timezone=1,
                elevation=None,
            ),
        ),
        (2, 0, make_body(["2025-03-01T00:00"], [[1]], utc_offset_seconds=0.5)),
        (2, 50, make_body(times, [1])),
        (2, 50, make_body(times, "warm")),
        (2, 50, make_body({}, [1])),
        (2, 50, make_body(times, [], hourly_units=[])),
        (2, 50, make_body([], [], hourly="", reason="No data")),
        *((3, 0, body) for body in INVALID_DOCUMENTS),
    ]
    rows = [
        (
            index,
            f"run {hour}",
            location_id,
            IN_DST_GAP + timedelta(hours=hour),
            200,
            "application/json",
            body,
        )
        for index, (location_id, hour, body) in enumerate(responses)
    ]
    return [
        *rows[::-1],
        (99, "run", 3, NOW, 500, None, responses[2][2]),
        (100, "run", 3, NOW, 200, None, responses[2][2]),
    ]


def _weather_messages() -> list[tuple]:
    edge_cases = [
        make_forecast_record("2025-03-30T01:00", nan, humidity=3),
        make_forecast_record(
            "2025-03-30T01:00:00.75", None, imported_at=None, utc_offset_seconds=3600.0
        ),
        make_forecast_record("1969-12-31T23:59:59.5", timezone=5),
        {"time": "2025-03-09T02:30"},
        *(
            make_forecast_record(time)
            for time in (
                None,
                "soon",
                "2025-03-30",
                "2025-03-30T24:00",
                "2025-03-30T01:00Z",
                1743296400,
            )
        ),
        make_forecast_record("2025-03-30T02:00", "50"),
        make_forecast_record("2025-03-30T02:00", imported_at="yesterday"),
        make_forecast_record("2025-03-30T02:00", imported_at=5),
        make_forecast_record("2025-03-30T02:00", utc_offset_seconds=0.5),
    ]

    def make_hourly_batch(temperature: float, imported_at: str, *days: int) -> bytes:
        times = (f"2025-03-{day}T0{hour}:00" for day in days for hour in range(3))
        return _encode_batch(
            [
                make_forecast_record(time, temperature, imported_at=imported_at)
                for time in times
            ]
        )

    messages = [
        (0, 1, b"[]"),
        (1, 1, _encode_batch(edge_cases[4:])),
        (2, 1, _encode_batch(edge_cases)),
        (2, 1, make_hourly_batch(1, "2025-03-29T02:00", 28, 30)),
        (3, 2, make_hourly_batch(2, "2025-03-29T03:00", 21)),
        (4, 2, make_hourly_batch(3, "2025-03-29T04:00", 21, 31)),
        (26, 1, make_hourly_batch(4, "2025-03-01T00:00", 28, 30, 31)),
        (27, 7, make_hourly_batch(5, "2025-03-30T03:00", 30, 30)),
        *((28, 2, value) for value in INVALID_BATCHES),
    ]
    rows = [
        (
            5 * index,
            index % 3,
            "forecasts",
            NOW + timedelta(hours=hour),
            location_id,
            None if index == 3 else b"run",
            value,
        )
        for index, (hour, location_id, value) in enumerate(messages)
    ]
    return rows[::-1] + rows[2:5]


def _raw_weather(rng: random.Random) -> list[tuple]:
    now, rows = datetime_to_epoch_seconds(NOW), []
    for _ in range(700):
        time = rng.choice(
            [
                now - SECONDS_PER_HOUR * rng.randrange(-20, 200),
                datetime_to_epoch_seconds(datetime(2025, 3, 9))
                + SECONDS_PER_HOUR * rng.randrange(99),
            ]
        )
        imported_at = (
            now - SECONDS_PER_HOUR * rng.randrange(0, 400, 2) + rng.choice([0, 0, 1])
        )
        temperature = rng.randrange(-200, 400) / 4
        latitude = rng.choice([-12.25, -12.25, -0.04])
        if rng.random() < 0.15:
            time = rng.choice(
                [None, 0, -1, time + 1800, time * 1000, -62135596800, -62135596801]
            )
        if rng.random() < 0.15:
            temperature = rng.choice([None, nan, inf, -inf, 9999.0, -148.0])
            latitude = rng.choice([None, nan, 1.0])
        if rng.random() < 0.1:
            imported_at = rng.choice([None, 0, imported_at * 1000])
        timezone = rng.choice([None, "", "GMT"])
        rows.append(
            (
                rng.choice([1, 1, 2, 4]),
                time,
                temperature,
                latitude,
                40.0,
                12.5,
                timezone,
                0,
                imported_at,
            )
        )
    return [
        *rows,
        *rows[:30],
        (3, None, 1.0, None, None, None, None, None, now - 2 * SECONDS_PER_HOUR),
    ]


def _weather_load(rng: random.Random) -> list[tuple]:
    """Build hourly rows like those in ``raw_weather``, adding a new location and excluding the week of 17 March."""
    excluded_week = range(
        datetime_to_epoch_seconds(datetime(2025, 3, 17)),
        datetime_to_epoch_seconds(datetime(2025, 3, 24)),
    )
    hourly_rows = [
        row
        for row in _raw_weather(rng)[:200]
        if row[1] is None or row[1] not in excluded_week
    ]
    rows = [
        (
            rng.choice([location_id, location_id, 8]),
            *rest,
            NOW + timedelta(hours=rng.randrange(3)),
        )
        for location_id, *rest in hourly_rows
    ]
    return rows + rows[:10]


def _task_events(rng: random.Random) -> list[tuple]:
    rows = []
    time = IN_DST_GAP.replace(hour=0, microsecond=0)
    for event_id in range(0, 1200, 3):
        time += timedelta(minutes=rng.choice([0, 0, 5, 10]))
        event_time = time - timedelta(hours=3 * (rng.random() < 0.08))
        status = rng.choice(
            [
                "failure",
                "failure",
                "retry",
                "retry",
                "retry",
                "success",
                "skipped",
                "Failure",
            ]
        )
        job_id, task_id = rng.choice(
            [
                ("load", "a"),
                ("load", "a"),
                ("Load", "a"),
                (None, None),
                ("unknown", "unknown"),
            ]
        )
        rows.append(
            (
                event_id,
                event_time,
                job_id,
                task_id,
                status,
                rng.choice([None, 2]),
                rng.choice([None, "", "100%s\nfull"]),
            )
        )
    return rows[::-1] + rows[::9]


def _table_probes(rng: random.Random) -> list[tuple]:
    rows = []
    time = IN_DST_GAP.replace(hour=0, microsecond=0)
    for probe_id in range(0, 600, 2):
        time += timedelta(
            minutes=rng.choice([0, 10, 10, 10, 20, 30]), days=2 * (rng.random() < 0.02)
        )
        checked_at = time - timedelta(hours=5 * (rng.random() < 0.08))
        table, feed = rng.choice(
            [("a.hourly", "weather"), ("A.hourly", "other"), ("a.annual", "financials")]
        )
        age = timedelta(
            hours=rng.choice([-1, 2, 168, 168]), microseconds=rng.choice([0, 1, 1])
        )
        latest_ts = None if rng.random() < 0.1 else checked_at - age
        rows.append(
            (
                probe_id,
                checked_at,
                table,
                feed,
                rng.choice([None, 5, 5, 5, 5, 0]),
                latest_ts,
            )
        )
    return rows[::-1] + rows[::9]
