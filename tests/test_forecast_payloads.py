"""Tests that forecast message processing cost is bounded by payload size. All responses and messages are synthetic."""

import json
import random
import re

import pyarrow.parquet as pq

from ledgerwind.jobs.producers import publish_forecasts
from ledgerwind.operators.messages import validate_forecast_records
from ledgerwind.schemas import FORECAST_HEADERS, MESSAGE, LOCATION
from ledgerwind.sources.topics import FileTopic
from tests.odd_tables import NOW
from tests.support import frame, collect_sorted, get_physical_plan

RESPONSE_SCHEMA = "response_id long, run_id string, location_id long, fetched_at timestamp_ntz, status_code int, body string"


def test_payloads_contain_flat_records_and_are_not_copied_per_exploded_row(
    spark, warehouse, tmp_path
):
    time = "2025-03-01T00:00"
    json_like_text = '1-},{"time":}]'
    well_typed = [
        [],
        [(time, 1.5)],
        [(time, None), (json_like_text, 2), ("1-},{", 3e30)],
    ]
    inputs = [*well_typed, [(7, 1.0)], [(time, "7")]]
    expected = [*well_typed, [(None, 1.0)], [(time, None)]]

    def make_body(readings):
        hourly = {
            "time": [reading[0] for reading in readings],
            "temperature_2m": [reading[1] for reading in readings],
        }
        return json.dumps(
            {"timezone": json_like_text, "hourly_units": {}, "hourly": hourly}
        )

    topic = FileTopic(spark, str(tmp_path), FORECAST_HEADERS)
    responses_df = frame(
        spark,
        RESPONSE_SCHEMA,
        [
            (n, "run", n, NOW, 200, make_body(readings))
            for n, readings in enumerate(inputs)
        ],
    )
    assert publish_forecasts(warehouse, topic, responses_df, "batch") == 6
    common_fields = dict.fromkeys(LOCATION.names) | {
        "timezone": json_like_text,
        "imported_at": NOW.isoformat(timespec="microseconds"),
    }
    expected_payloads = [
        [
            {"time": ts, "temperature_2m": value, **common_fields}
            for ts, value in readings
        ]
        for readings in expected
    ]
    assert (
        list(map(json.loads, collect_sorted(topic.read(), "msg_offset", "msg_value")))
        == expected_payloads
    )
    payload_attribute = re.search(
        r"msg_value#\d+",
        plan := get_physical_plan(validate_forecast_records(topic.read())),
    ).group()
    [explode_args] = re.findall(r"^Arguments: posexplode.*", plan, re.MULTILINE)
    assert not re.search(rf"{payload_attribute}\b", explode_args)


def test_topic_is_written_in_small_row_groups(spark, tmp_path):
    rng = random.Random(1)
    messages_df = frame(
        spark,
        MESSAGE,
        [(0, offset, NOW, b"run", rng.randbytes(10_000)) for offset in range(1200)],
    )
    FileTopic(spark, str(tmp_path)).replay(messages_df.coalesce(1), "batch")
    [metadata] = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert metadata.num_rows == 1200 and metadata.num_row_groups >= 3
