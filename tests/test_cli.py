"""End-to-end CLI tests, from a CSV export to a recommendation."""

import pyarrow.parquet as pq
import pytest

from tests.support.datasets import (
    make_csv_lines,
    make_document,
    make_request,
    track,
    update,
    write_tables,
)
from tonearm import cli
from tonearm.cli import TOKEN_VARIABLE, main
from tonearm.jobs import documents as document_jobs
from tonearm.jobs.index import load_index
from tonearm.sources.provider import ProviderResponse
from tonearm.streaming.requests import read_playlists


@pytest.fixture
def folder(spark, tmp_path):
    (tmp_path / "tracks_raw.csv").write_text(
        "\n".join(make_csv_lines([*map(track, "abcdefgh"), track("bad", year="19xx")]))
    )
    tables = {
        "track_updates": [update(1, 0, "twin") | track("twin", sound="a")],
        "track_documents": [make_document(1, 0, "twin", "Twin Title")],
        "song_requests": [make_request(1, "Ana - Song a")],
    }
    return write_tables(tmp_path, tables)


def test_upserts_and_fetched_responses_are_visible_to_downstream_commands(
    spark, folder, capsys, monkeypatch
):
    catalog_dir, live_dir, index_dir, responses_dir = (
        f"{folder}/{name}" for name in ("catalog", "live", "index", "answers")
    )
    main(["clean", f"{folder}/tracks_raw.csv", catalog_dir])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 9
    main(["upsert", f"{folder}/track_updates.parquet", catalog_dir, live_dir])
    main(["index", f"{live_dir}/tracks", index_dir, "--clusters", "1"])
    assert load_index(spark, index_dir).tracks().count() == 9
    for _ in range(2):
        main(["export", live_dir, f"{folder}/export"])
        assert pq.read_table(capsys.readouterr().out.strip()).shape == (10, 19)

    # Use a dummy token and a fake provider.
    monkeypatch.setenv(TOKEN_VARIABLE, "made-up")
    monkeypatch.setattr(
        cli,
        "HttpProvider",
        lambda *_: lambda key: ProviderResponse(
            200, f'{{"id":"{key}","name":"Got {key}"}}'
        ),
    )
    monkeypatch.setattr(document_jobs, "SECONDS_PER_WAVE", 0.005)
    main(
        [
            "fetch",
            live_dir,
            f"{folder}/track_documents.parquet",
            responses_dir,
            "https://tracks.example",
            "--rate",
            "1000",
        ]
    )
    main(["save-metadata", f"{folder}/track_documents.parquet", f"{folder}/saved"])
    main(
        [
            "recommend",
            index_dir,
            "Ana - Song a",
            "--documents",
            f"{folder}/saved,{responses_dir}",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(title in stdout for title in ("Got a", "Got h", "Twin Title"))
    main(["lookup", f"{folder}/saved", "twin"])
    assert "Twin Title" in capsys.readouterr().out


def test_named_queries(folder, capsys):
    main(["query", "metadata_scan", folder])
    assert "Twin Title" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from.*tracks_per_decade"):
        main(["query", "nothing", folder])


def test_fetch_requires_token(spark, monkeypatch):
    monkeypatch.delenv(TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=TOKEN_VARIABLE):
        main(["fetch", "catalog", "documents", "answers", "https://tracks.example"])
