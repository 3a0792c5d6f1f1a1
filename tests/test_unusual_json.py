"""Tests for valid JSON edge cases and malformed JSON. All data is synthetic."""

import json

import pytest

from ledgerwind.operators import directory, drift, filings, messages, responses
from ledgerwind.schemas import FILING_RECORD, LONG, MESSAGE, schema
from ledgerwind.sources import staging
from tests.odd_tables import NOW, make_forecast_record
from tests.support import to_multiset, frame, collect_sorted

RESPONSE_SCHEMA = "response_id long, run_id string, cik string, fetched_at timestamp_ntz, status_code int, body string"
PAGE_SCHEMA = "page_id long, fetched_at timestamp_ntz, body string"
DOCUMENT_TEMPLATE = '{"cik": %s, "facts": {"us-gaap": {"Other": %s, "Assets": {"units": {"USD": [{"val": 5}]}}}}}'


@pytest.fixture
def plain(spark):
    """Return a new session whose config has not yet been modified by any reader."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def make_responses_df(spark, *bodies):
    return frame(
        spark,
        RESPONSE_SCHEMA,
        [
            (response_id, "run", str(response_id), NOW, 200, body)
            for response_id, body in enumerate(bodies)
        ],
    )


def make_messages_df(spark, *payloads):
    rows = [
        (0, offset, NOW, b"run", payload.encode(), 1)
        for offset, payload in enumerate(payloads)
    ]
    return frame(spark, schema(MESSAGE, location_id=LONG), rows)


def make_pages_df(spark, *bodies):
    return frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, NOW, body) for page_id, body in enumerate(bodies)],
    )


def flatten_latest_documents(documents_df):
    catalog_df = frame(
        documents_df.sparkSession,
        "metric string, label string, unit string",
        [("Assets", "", "USD")],
    )
    return filings.flatten_financials(
        filings.get_latest_documents(documents_df), catalog_df, ["response_id"]
    )


def test_document_with_duplicate_keys_is_parsed(plain):
    assert to_multiset(
        flatten_latest_documents(
            make_responses_df(
                plain, DOCUMENT_TEMPLATE % (1, '{"label": "a", "label": "b"}')
            )
        ).select("value")
    ) == {(5,): 1}


def test_staged_document_with_duplicate_keys_is_parsed(spark, plain, tmp_path):
    documents_df = make_responses_df(
        spark, DOCUMENT_TEMPLATE % (1, '{"label": "a", "label": "b"}')
    ).selectExpr("*", "'A' AS ticker")
    staging.stage_documents(documents_df, str(tmp_path))
    assert to_multiset(
        staging.read_staged(plain, str(tmp_path)).select(responses.count_concepts())
    ) == {(2,): 1}


def test_page_with_duplicate_keys_is_parsed(plain):
    pages_df = make_pages_df(
        plain, '{"0": {"ticker": "OLD", "ticker": "NEW", "cik_str": 7}}'
    )
    assert to_multiset(directory.build_ticker_directory(pages_df)) == {
        ("NEW", "0000000007", 1): 1
    }


def test_message_with_duplicate_keys_is_parsed(plain):
    messages_df = make_messages_df(
        plain, '[{"ticker": "A", "label": {"a": 1, "a": 2}}]'
    )
    assert to_multiset(
        messages.decode_filings(messages_df).select("ticker", "label")
    ) == {("A", None): 1}
    assert to_multiset(
        drift.detect_schema_drift(messages_df, FILING_RECORD).select(
            "records", "mistyped"
        )
    ) == {(1, 1): 1}


def test_trailing_content_after_json_value_is_rejected(spark):
    suffixes = ['],"x":[0', ',"x":0', ',"value":{}', '},"x":{"y":0', "}}", ",0", "]"]
    validation_df = responses.check_facts_payload(
        make_responses_df(
            spark, *(DOCUMENT_TEMPLATE % (1, "{}") + suffix for suffix in suffixes)
        )
    )
    assert to_multiset(validation_df.select("verdict")) == {
        ("not_json",): len(suffixes)
    }
    messages_df = make_messages_df(
        spark, *('[{"ticker": "A"}]' + suffix for suffix in suffixes)
    )
    assert to_multiset(messages.inspect_messages(messages_df).select("fault")) == {
        ("not_json",): len(suffixes)
    }
    assert messages.decode_filings(messages_df).isEmpty()


def test_cik_accepts_zero_padded_string(spark):
    documents_df = make_responses_df(
        spark,
        *(
            DOCUMENT_TEMPLATE % (cik, "{}")
            for cik in ("3", '"0000000003"', '"3x"', '"-3"')
        )
    )
    assert collect_sorted(
        flatten_latest_documents(documents_df), "response_id", "cik"
    ) == ["3", "3", None, None]


def test_pages_without_valid_entries_are_reported(spark):
    valid_body = '{"0": {"ticker": "A", "cik_str": 1}}'
    bodies = [
        "{}",
        '{"error": "rate limited"}',
        '{"0": {"ticker": 5}}',
        valid_body,
        "[]",
        "{",
    ]
    assert collect_sorted(
        directory.find_unreadable_pages(make_pages_df(spark, *bodies)),
        "page_id",
        "page_id",
        "reason",
    ) == [
        (0, "no_entries"),
        (1, "no_entries"),
        (2, "no_entries"),
        (4, "not_object"),
        (5, "not_json"),
    ]


def test_rejected_record_retains_invalid_field_and_original_payload(spark):
    records = [
        make_forecast_record("2025-03-30T01:00"),
        make_forecast_record("2025-03-30T02:00", "41.5F", sensor={"id": [7]}),
    ]
    [rejected_row] = messages.get_invalid_records(
        messages.validate_forecast_records(make_messages_df(spark, json.dumps(records)))
    ).collect()
    assert (
        rejected_row.position,
        rejected_row.bad_field,
        json.loads(rejected_row.record),
    ) == (1, "temperature_2m", records[1])
