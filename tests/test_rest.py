"""Tests for the REST client, using stubbed responses and a fake clock."""

import io
import math
from urllib.error import HTTPError

import pytest

from pricetrail.errors import ServiceError
from pricetrail.plans.ingest import ingest_snapshots
from pricetrail.sources import rest
from pricetrail.sources.lake import Lake
from pricetrail.sources.rest import RateLimitedConnection, FetchPolicy, HttpTransport
from pricetrail.sources.service import RestService
from tests.support import day, collect_rows

NO_DELAY_POLICY = FetchPolicy(requests_per_second=math.inf, first_backoff_seconds=0)


class FakeClock:
    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def make_stub_connection(policy: FetchPolicy, *responses):
    """Return a connection that replays the responses in order, and a list that records its request times."""
    clock = FakeClock()
    response_iter = iter(responses)
    request_times = []

    def stub_transport(request, timeout):
        assert timeout == policy.timeout_seconds
        request_times.append(clock.now)
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    return RateLimitedConnection(stub_transport, policy, clock), request_times


def test_retries_transient_failures_with_exponential_backoff():
    failures = [
        TimeoutError(),
        (429, None),
        (200, '[{"a":'),
        (200, '{"error": "x"}'),
        (200, '[{"a": NaN}]'),
    ]
    connection, request_times = make_stub_connection(
        FetchPolicy(max_attempts=6), *failures, (200, "[]")
    )
    assert connection.ask({}) == {
        "attempts": 6,
        "http_status": 200,
        "body": "[]",
        "succeeded": True,
    }
    assert request_times == [0, 1, 3, 7, 15, 31]


@pytest.mark.parametrize(("status", "attempts"), [(500, 4), (404, 1)])
def test_retries_are_bounded_and_client_error_is_not_retried(status, attempts):
    connection, _ = make_stub_connection(FetchPolicy(), *[(status, None)] * 9)
    assert connection.ask({}) == {
        "attempts": attempts,
        "http_status": status,
        "body": None,
        "succeeded": False,
    }


def test_rate_limit_is_divided_across_connections():
    connection, request_times = make_stub_connection(
        FetchPolicy(connections=4, requests_per_second=2), *[(200, "[]")] * 3
    )
    for _ in range(3):
        connection.ask({})
    assert request_times == [0, 2, 4]


def test_http_transport_returns_error_status(monkeypatch):
    def failing_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            "https://prices.example/api/games?ids=1",
            5,
        )
        raise HTTPError(request.full_url, 503, "unavailable", None, io.BytesIO())

    monkeypatch.setattr(rest, "urlopen", failing_urlopen)
    assert HttpTransport("https://prices.example/api/")(
        {"endpoint": "games", "params": "ids=1"}, 5
    ) == (503, None)


def test_ingest_paginates_deals_and_batches_game_lookups(spark, folder):
    def stub_transport(request, timeout):
        import json
        from urllib.parse import parse_qsl

        params = dict(parse_qsl(request["params"]))
        if request["endpoint"] == "deals":
            assert (params["onSale"], params["sortBy"], params["pageSize"]) == (
                "1",
                "dealRating",
                "60",
            )
            game_ids = [f"{params['pageNumber']}&{number}" for number in range(30)] + [
                None,
                "",
                "1,2",
            ]
            return 200, json.dumps([{"gameID": game_id} for game_id in game_ids])
        ids = params["ids"].split(",") if params else []
        return 200, json.dumps(
            [{"info": {"gameID": game_id, "title": len(ids)}} for game_id in ids]
        )

    lake = Lake(folder)
    row_counts = ingest_snapshots(
        RestService(spark, stub_transport, NO_DELAY_POLICY), lake, [day(1)], pages=2
    )
    assert row_counts == {"deals": 66, "games": 60, "stores": 0}
    batch_sizes = dict(
        collect_rows(lake.read_feed("games"), "info.gameid", "info.title")
    )
    assert set(batch_sizes) == {
        f"{page}&{number}" for page in range(2) for number in range(30)
    }
    assert sorted(batch_sizes.values()) == ["10"] * 10 + ["25"] * 50


def test_ingest_rejects_zero_pages_before_writing(spark, folder):
    with pytest.raises(ValueError, match="at least one page"):
        ingest_snapshots(
            RestService(spark, lambda request, timeout: (200, "[]")),
            Lake(folder),
            [day(1)],
            pages=0,
        )
    assert folder.names() == []


def test_feed_with_failed_request_is_not_landed(spark, folder):
    def stub_transport(request, timeout):
        return (
            (500, None) if request["params"].endswith("pageNumber=1") else (200, "[{}]")
        )

    with pytest.raises(
        ServiceError, match="pageNumber=1 gave no records in 4 attempts"
    ):
        ingest_snapshots(
            RestService(spark, stub_transport, NO_DELAY_POLICY),
            Lake(folder),
            [day(1)],
            pages=2,
        )
    assert folder.names() == []
