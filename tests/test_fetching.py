"""Tests for fetching documents. The provider, URL and token are fake; no network calls are made."""

import io
import json
import time
from email.message import Message
from urllib.error import HTTPError, URLError

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import make_document, make_dataframe, track
from tests.support.stops import stopped_before_marking
from tonearm.jobs.documents import fetch_missing_documents
from tonearm.plans.metadata import get_latest_metadata, parse_documents
from tonearm.sources import provider
from tonearm.sources.provider import (
    ProviderResponse,
    HttpProvider,
    RateLimitedClient,
    RateLimit,
)

FAST_RATE_LIMIT = RateLimit(
    calls_per_second=10_000, workers=2, attempts=2, backoff_seconds=0.001
)


@pytest.fixture
def calls(tmp_path):
    """Return the path of the fake provider's call log. A file is needed because tasks run in separate processes."""
    return tmp_path / "calls.log"


def make_fake_provider(log_path, **statuses):
    def respond(track_id):
        with open(log_path, "a") as log:
            log.write(f"{track_id} {time.time()}\n")
        status = statuses.get(track_id, 200)
        return ProviderResponse(
            status,
            json.dumps(
                {"id": track_id, "name": "Fetched"}
                if status == 200
                else {"error": status}
            ),
        )

    return respond


def read_requested_ids(log_path):
    return sorted(line.split()[0] for line in log_path.read_text().splitlines())


def test_fetches_only_missing_documents_and_resumes_after_interruption(
    spark, tmp_path, calls
):
    tracks = make_dataframe(
        spark,
        "tracks_raw",
        [track(track_id) for track_id in ["known", *"aabcde", "", None]],
    )
    documents = make_dataframe(
        spark,
        "track_documents",
        [
            make_document(7, 0, "known"),
            make_document(9, 0, "a") | {"payload": '{"id":"a'},
        ],
    )

    def fetch(**statuses):
        calls.write_text("")
        return fetch_missing_documents(
            tracks,
            documents,
            f"{tmp_path}/answers",
            make_fake_provider(calls, **statuses),
            FAST_RATE_LIMIT,
            wave_size=3,
        )

    with stopped_before_marking("from-13"):
        fetch(b=404, c=503)
    assert read_requested_ids(calls) == list("abccde")
    responses = fetch()
    assert read_requested_ids(calls) == list("cde")
    fetch()
    assert read_requested_ids(calls) == []

    assert sorted(collect_rows(responses.select("fetch_id"))) == list(
        zip(range(10, 16))
    )
    metadata = get_latest_metadata(
        parse_documents(documents.unionByName(responses.select(documents.columns)))
    )
    assert_same_rows(metadata.select("id"), zip(["known", *"acde"]))


def test_rate_limit_is_enforced_across_workers(spark, tmp_path, calls):
    tracks = make_dataframe(spark, "tracks_raw", [track(f"t{i}") for i in range(60)])
    rate_limit = RateLimit(calls_per_second=40, workers=4)
    fetch_missing_documents(
        tracks,
        make_dataframe(spark, "track_documents", []),
        f"{tmp_path}/answers",
        make_fake_provider(calls),
        rate_limit,
    )
    timestamps = [float(line.split()[1]) for line in calls.read_text().splitlines()]
    assert len(timestamps) == 60
    assert (
        max(
            sum(start <= timestamp < start + 0.95 for timestamp in timestamps)
            for start in timestamps
        )
        <= 40
    )


def test_client_respects_retry_after(monkeypatch):
    delays = []
    responses = iter(
        [ProviderResponse(429, retry_after=7), ProviderResponse(200, "{}")]
    )
    monkeypatch.setattr(provider.time, "sleep", delays.append)
    assert (
        RateLimitedClient(lambda _: next(responses), FAST_RATE_LIMIT).record("a")[
            "status"
        ]
        == 200
    )
    assert delays == pytest.approx([0, 7], abs=0.1)


def test_401_raises_permission_error():
    with pytest.raises(PermissionError, match="401"):
        RateLimitedClient(lambda _: ProviderResponse(401), FAST_RATE_LIMIT).record("a")


def test_isolated_403_is_final_but_consecutive_403s_raise():
    client = RateLimitedClient(
        lambda track_id: ProviderResponse(403 if track_id == "barred" else 200),
        FAST_RATE_LIMIT,
    )
    assert all(
        client.record(track_id)["is_final"] for track_id in ["barred", "open"] * 30
    )
    with pytest.raises(PermissionError, match="403"):
        for _ in range(provider.MAX_FORBIDDEN_IN_A_ROW):
            client.record("barred")


def test_http_provider_requests_and_responses(monkeypatch):
    retry_headers = Message()
    response = io.BytesIO(b"{}")
    sent_requests = []
    retry_headers["Retry-After"], response.status = "3", 200
    outcomes = iter(
        [
            response,
            HTTPError("", 429, "", retry_headers, io.BytesIO(b"slow down")),
            URLError("no route"),
        ]
    )

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.get_header("Authorization")))
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(provider, "urlopen", fake_urlopen)
    client = HttpProvider("https://tracks.example/v1/", token="made-up-token")
    assert [client("a/b") for _ in range(3)] == [
        ProviderResponse(200, "{}"),
        ProviderResponse(429, "slow down", 3.0),
        ProviderResponse(None),
    ]
    assert sent_requests[0] == (
        "https://tracks.example/v1/a%2Fb",
        "Bearer made-up-token",
    )
    assert "made-up-token" not in repr(client)
