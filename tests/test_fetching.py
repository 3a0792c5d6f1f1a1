"""Tests for HTTP fetching, with local files in place of the provider APIs. The user agent and documents are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.sql.functions import col, floor

from ledgerwind.functions.times import epoch_micros
from ledgerwind.jobs import fetching
from ledgerwind.operators import requests
from ledgerwind.operators.directory import resolve_cik, build_ticker_directory
from ledgerwind.sources.http import Client, HttpResponse, fetch_documents, http_get
from tests.support import to_multiset, frame, collect_sorted

USER_AGENT = "tests nobody@example.invalid"


def test_rate_limit_applies_across_connections(spark):
    client = Client(
        USER_AGENT,
        3,
        lambda request, headers, timeout: HttpResponse(
            200, headers["User-Agent"], f"{request['url']} {timeout}"
        ),
    )
    responses_df = fetch_documents(
        spark.range(16).select(col("id").cast("string").alias("url")),
        client,
        30,
        per_second=8,
    )
    responses = responses_df.withColumn(
        "slot", floor(epoch_micros(col("fetched_at")) / 125_000)
    ).collect()
    assert {(response.content_type, response.body) for response in responses} == {
        (USER_AGENT, f"{url} 30") for url in range(16)
    }
    assert (
        max(response.slot for response in responses)
        - min(response.slot for response in responses)
        >= 15
    )


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (TimeoutError(), HttpResponse()),
        (
            urllib.error.HTTPError(
                "", 403, "", {"Content-Type": "text/html"}, io.BytesIO(b"no")
            ),
            HttpResponse(403, "text/html", "no"),
        ),
    ],
)
def test_http_get_returns_errors_as_responses(monkeypatch, error, reply):
    def failing_urlopen(request, timeout):
        assert (request.get_header("User-agent"), timeout) == (USER_AGENT, 10)
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert (
        http_get({"url": "https://example.invalid"}, {"User-Agent": USER_AGENT}, 10)
        == reply
    )


def test_forecast_urls(spark):
    locations_df = frame(
        spark,
        "location_id long, latitude double, longitude double",
        [(1, -0.00001, 40.0)],
    )
    query = (
        requests.build_forecast_requests(locations_df, fahrenheit=False)
        .first()
        .url.split("?")[1]
    )
    assert (
        query
        == "latitude=-0.000010&longitude=40.000000&hourly=temperature_2m&temperature_unit=celsius"
    )


def test_fetches_each_company_once_per_run(spark, warehouse, tmp_path):
    entries = [
        {"ticker": "A", "cik_str": 1},
        {"ticker": "A-B", "cik_str": 1},
        {"ticker": "GONE", "cik_str": 2},
    ]
    (tmp_path / "directory.json").write_text(json.dumps(dict(enumerate(entries))))
    client = Client(USER_AGENT, connections=2)
    document_path = tmp_path / "0000000001.json"
    directory_responses_df = fetching.fetch_directory(
        warehouse, client, "monday", f"file://{tmp_path}/directory.json"
    )
    companies_df = resolve_cik(
        frame(spark, "ticker string", [("a",), ("A-B",), ("GONE",), ("Z",)]),
        build_ticker_directory(directory_responses_df),
    )

    for run_id, body in [
        ("monday", "first"),
        ("monday", "not fetched"),
        ("tuesday", "second"),
    ]:
        document_path.write_text(body)
        fetching.fetch_filings(
            warehouse, client, companies_df, run_id, f"file://{tmp_path}/%s.json"
        )
    stored_df = fetching.filing_responses_table(warehouse).read()
    assert to_multiset(stored_df.select("cik", "body")) == {
        ("0000000001", "first"): 1,
        ("0000000001", "second"): 1,
        ("0000000002", None): 2,
    }
    assert (
        collect_sorted(
            stored_df.dropDuplicates(["response_id"]), "response_id", "run_id"
        )
        == ["monday"] * 2 + ["tuesday"] * 2
    )
