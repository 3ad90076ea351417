"""Parallel URL fetching, on file:// URLs of files the test writes (no network)."""

import pytest

from skylog.sources.http_fetch import fetch_urls


def test_fetch_file_urls(spark, tmp_path):
    urls = []
    for i in range(12):
        p = tmp_path / f"page{i}.json"
        # Made-up feed page bodies.
        p.write_text(f'[{{"id": "r{i}"}}]')
        urls.append((p.as_uri(),))
    df = spark.createDataFrame(urls + urls[:3], "url string")
    got = fetch_urls(df, tasks=3).collect()
    assert len(got) == 12
    assert all(r["http_status"] == 200 for r in got)
    assert sorted(r["body"] for r in got) == sorted(f'[{{"id": "r{i}"}}]' for i in range(12))


def test_fetch_failure_fails_job_or_is_kept(spark, tmp_path):
    good = tmp_path / "ok.json"
    good.write_text("[]")
    missing = (tmp_path / "missing.json").as_uri()
    df = spark.createDataFrame([(good.as_uri(),), (missing,)], "url string")
    with pytest.raises(Exception):
        fetch_urls(df).collect()
    kept = {r["url"]: r for r in fetch_urls(df, fail_on_error=False).collect()}
    assert kept[good.as_uri()]["http_status"] == 200
    assert kept[missing]["http_status"] is None and kept[missing]["error"]
