"""Tests for geocoding response parsing and the live search service. All responses are synthetic."""

import io
import json
import uuid
from collections import Counter
from itertools import pairwise
from urllib.error import HTTPError, URLError

import pytest

from flatmart import schemas
from flatmart.geocoding.live import LiveGeocoder
from flatmart.geocoding.responses import ResponseGeocoder
from flatmart.plans.geocode import geocode_transactions
from flatmart.sources import search_service
from flatmart.sources.search_service import HttpSearch, SearchService
from tests.support import INGESTED_AT, assert_same_rows, make_df, make_sale

MATCH_RESPONSE = json.dumps(
    {"results": [{"LATITUDE": "1.5", "LONGITUDE": -2}, {"LATITUDE": "NIL"}]}
)
NO_MATCH_RESPONSE = '{"results":[]}'
FOUND = (1.5, -2.0, "OK")
NOT_FOUND = (None, None, "NOT_FOUND")
ERROR = (None, None, "ERROR")


def streets(spark, names):
    return make_df(spark, [(name,) for name in names], "street_name string")


def make_geocoder(spark, attempts: dict[str, list]) -> ResponseGeocoder:
    rows = [
        (name, INGESTED_AT, *response)
        for name, responses in attempts.items()
        for response in responses
    ]
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return ResponseGeocoder(make_df(spark, indexed_rows, schemas.SEARCH_RESPONSES))


def test_resolves_geocode_result_from_attempt_sequence(spark):
    cases = {
        "found": ([(200, MATCH_RESPONSE), (200, NO_MATCH_RESPONSE)], FOUND),
        "found at the third attempt": (
            [(None, None), (429, "{}"), (200, MATCH_RESPONSE)],
            FOUND,
        ),
        "found too late": ([(None, None)] * 3 + [(200, MATCH_RESPONSE)], ERROR),
        "unknown": ([(200, NO_MATCH_RESPONSE)], NOT_FOUND),
        "rate limited to the end": ([(429, '{"message":"wait"}')] * 3, NOT_FOUND),
        "cut off at the end": ([(429, "{}"), (None, None)], ERROR),
        "refused": ([(401, NO_MATCH_RESPONSE), (200, MATCH_RESPONSE)], ERROR),
        "truncated": ([(200, MATCH_RESPONSE[:-2])], ERROR),
        "followed by rubbish": ([(200, MATCH_RESPONSE + "]")], ERROR),
        "bad first entry": ([(200, MATCH_RESPONSE.replace("1.5", "1.5d"))], ERROR),
        "never searched": ([], ERROR),
    }
    geocoder = make_geocoder(
        spark, {name: attempts for name, (attempts, _) in cases.items()}
    )
    expected = [(name, *outcome) for name, (_, outcome) in cases.items()]
    assert_same_rows(geocoder(streets(spark, cases)), expected)


def test_job_joins_on_exact_street_name_and_warns_on_missing_coordinates(
    spark, warehouse, caplog
):
    names = ["MILL RD", "MILL RD", "mill rd", "LOST RD", None]
    transactions_df = make_df(spark, [make_sale(street_name=name) for name in names])
    geocoder = make_geocoder(
        spark,
        {"MILL RD": [(200, MATCH_RESPONSE)], "LOST RD": [(200, NO_MATCH_RESPONSE)]},
    )
    summary = geocode_transactions(transactions_df, geocoder, warehouse, INGESTED_AT)

    assert summary.streets_by_status == {"OK": 1, "NOT_FOUND": 1, "ERROR": 1}
    assert (summary.enriched_rows, summary.rows_without_coordinates) == (5, 3)
    assert "3 transactions are not on the map" in caplog.text
    enriched_df = warehouse.enriched.read_day(INGESTED_AT.date()).select(
        "street_name", "latitude"
    )
    assert_same_rows(enriched_df, zip(names, [1.5, 1.5, None, None, None]))


@pytest.fixture
def call_log(tmp_path):
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def search(call_log):
    """Return a fake search that writes one file per call and raises for FATAL during an outage."""
    responses = {
        "BUSY": (429, "busy"),
        "OFFLINE": (None, None),
        "REFUSED": (401, NO_MATCH_RESPONSE),
    }

    def fake_search(street):
        if street == "FATAL" and (call_log.parent / "outage").exists():
            raise RuntimeError("the job is stopped")
        (call_log / uuid.uuid4().hex).write_text(street)
        return responses.get(street, (200, MATCH_RESPONSE))

    return fake_search


def count_calls(call_log) -> Counter:
    return Counter(path.read_text() for path in call_log.iterdir())


def test_retries_only_network_errors_and_rate_limits(
    spark, warehouse, search, call_log
):
    geocoder = LiveGeocoder(
        SearchService(search, 0, 0), warehouse.root / "some receipts"
    )
    result_df = geocoder(streets(spark, ["A/B É", "BUSY", "OFFLINE", "REFUSED"]))
    error_rows = [(name, *ERROR) for name in ("BUSY", "OFFLINE", "REFUSED")]
    assert_same_rows(result_df, [("A/B É", *FOUND), *error_rows])
    assert count_calls(call_log) == {"A/B É": 1, "BUSY": 3, "OFFLINE": 3, "REFUSED": 1}


def test_restart_does_not_repeat_completed_requests(spark, warehouse, search, call_log):
    names = [*"ABCDE", "FATAL", *"VWXYZ"]
    geocoder = LiveGeocoder(
        SearchService(search, 0, 0, lanes=1), warehouse.root / "receipts"
    )
    outage_marker = call_log.parent / "outage"
    outage_marker.touch()
    with pytest.raises(Exception, match="the job is stopped"):
        geocoder(streets(spark, names).coalesce(1))
    assert count_calls(call_log) == Counter("ABCDE")

    outage_marker.unlink()
    assert_same_rows(
        geocoder(streets(spark, names)), [(name, *FOUND) for name in names]
    )
    assert count_calls(call_log) == Counter(names)


def test_parallel_requests_respect_global_rate_limit(spark, warehouse, search):
    service = SearchService(search, lanes=3)
    responses_df = service.fetch(
        streets(spark, "ABCDEF"), warehouse.root.make_folder().uri()
    )
    request_times = sorted(
        row[0] for row in responses_df.selectExpr("double(requested_at)").collect()
    )
    slots = [timestamp // service.seconds_between_calls for timestamp in request_times]
    assert service.seconds_between_calls == 0.3
    assert len(slots) == 6 and all(
        earlier < later for earlier, later in pairwise(slots)
    )


def test_http_search_returns_errors_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("BUSY"):
            raise HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO(b"wait"))
        if request.full_url.endswith("OFFLINE"):
            raise URLError("no route")
        response = io.BytesIO(request.full_url.encode())
        response.status = 200
        return response

    monkeypatch.setattr(search_service, "urlopen", fake_urlopen)
    search = HttpSearch("https://search.invalid/?page=1", "street")
    assert search("A & É") == (
        200,
        "https://search.invalid/?page=1&street=A+%26+%C3%89",
    )
    assert search("BUSY") == (429, "wait")
    assert search("OFFLINE") == (None, None)
