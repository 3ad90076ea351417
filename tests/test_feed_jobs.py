"""Feed-response jobs against plain-Python results computed with the json module."""

import json

import pytest

import feed_reference as ref
from compare import assert_same_rows
from testdata import data_dir
from skylog.sources import feeds
from skylog.sources.tables import read_table

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _docs(spark, folder):
    return read_table(spark, data_dir(folder), "feed_docs")


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_records(spark, folder):
    want = []
    for d in ref.responses(data_dir(folder)):
        for i, r in enumerate(ref.records(d)):
            want.append((d["doc_id"], d["feed"], i, ref.record_id(r), len(r) if isinstance(r, dict) else None))
    assert_same_rows(feeds.json_records(_docs(spark, folder)).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_summary(spark, folder):
    acc = {}
    for d in ref.responses(data_dir(folder)):
        a = acc.setdefault(d["feed"], [0, 0, 0, 0, set()])
        a[0] += 1
        ok = d["http_status"] == 200
        a[1] += ok
        a[2] += not ok
        recs = ref.records(d)
        a[3] += len(recs)
        a[4].update(x for x in map(ref.record_id, recs) if x is not None)
    want = [(f, a[0], a[1], a[2], a[3], len(a[4])) for f, a in acc.items()]
    assert_same_rows(feeds.fetch_summary(_docs(spark, folder)).collect(), want)


def _body_kind(body):
    if body is None:
        return "none"
    try:
        json.loads(body)
        return "json"
    except ValueError:
        return "text"


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_responses(spark, folder):
    want = [
        (d["doc_id"], d["feed"], d["url"], d["http_status"], d["fetched_at"], _body_kind(d["body"]))
        for d in ref.responses(data_dir(folder))
        if d["http_status"] != 200
    ]
    got = feeds.failed_responses(_docs(spark, folder)).collect()
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_leaves(spark, folder):
    want = []
    for d in ref.responses(data_dir(folder)):
        for i, r in enumerate(ref.records(d)):
            for path, v in ref.leaves(r):
                k = ref.kind(v)
                want.append(
                    (
                        d["doc_id"],
                        i,
                        path,
                        k,
                        v if k == "string" else None,
                        float(v) if k == "number" else None,
                        v if k == "boolean" else None,
                    )
                )
    got = feeds.flatten_leaves(_docs(spark, folder)).collect()
    assert_same_rows(got, want)


def _launch_records(folder):
    for d in ref.responses(data_dir(folder)):
        if d["feed"] in ("launches", "launches_latest"):
            for i, r in enumerate(ref.records(d)):
                yield d, i, r


@pytest.mark.parametrize("folder", FOLDERS)
def test_rename_reserved_keys(spark, folder):
    want = [
        (d["doc_id"], i, ref.record_id(r), "window" in r, r.get("window"))
        for d, i, r in _launch_records(folder)
    ]
    got = feeds.rename_reserved_keys(_docs(spark, folder))
    assert "window" not in got.columns
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_arrays(spark, folder):
    def at(a, i):
        return a[i] if isinstance(a, list) and i < len(a) else None

    want = []
    for d, i, r in _launch_records(folder):
        p = r.get("payloads")
        c = r.get("cores")
        cores = [x.get("core") if isinstance(x, dict) else None for x in c] if isinstance(c, list) else None
        want.append(
            (d["doc_id"], i, ref.record_id(r), len(p) if isinstance(p, list) else None,
             at(p, 0), at(p, 1), at(p, 2), at(cores, 0), at(cores, 1))
        )
    assert_same_rows(feeds.flatten_arrays(_docs(spark, folder)).collect(), want)


def expected_feed_schema(folder):
    acc = {}
    for d in ref.responses(data_dir(folder)):
        for r in ref.records(d):
            for path, v in ref.leaves(r):
                if path == "window" or path.startswith("window_"):
                    path = "window_col" + path[len("window"):]
                a = acc.setdefault((d["feed"], path), [0, 0, set(), 0])
                a[0] += 1
                if v is not None:
                    a[1] += 1
                    a[2].add(ref.kind(v))
                    a[3] += ref.is_integral_text(v)
    out = []
    for (feed, path), (n, nn, kinds, ints) in acc.items():
        if nn == 0 or len(kinds) > 1 or kinds == {"string"}:
            t = "string"
        elif kinds == {"boolean"}:
            t = "boolean"
        else:
            t = "bigint" if ints == nn else "double"
        out.append((feed, path, t, n, nn))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_feed_schema(spark, folder):
    got = feeds.infer_feed_schema(_docs(spark, folder)).collect()
    assert_same_rows(got, expected_feed_schema(folder))


def test_malformed_ok_body_fails(spark):
    # Made-up responses: one good array body and one truncated body with status 200.
    rows = [
        (1, "launches", "u", None, 200, '[{"id": "a"}]'),
        (2, "launches", "u", None, 200, '[{"id": "b"'),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, feed string, url string, fetched_at timestamp, http_status int, body string")
    with pytest.raises(Exception):
        feeds.json_records(docs).collect()
    with pytest.raises(Exception):
        feeds.fetch_summary(docs).collect()


def test_case_colliding_paths_fail(spark):
    # Made-up records whose keys differ only in case.
    rows = [(1, "payloads", "u", None, 200, '[{"id": "a", "Mass": 1}, {"id": "b", "mass": 2}]')]
    docs = spark.createDataFrame(rows, "doc_id bigint, feed string, url string, fetched_at timestamp, http_status int, body string")
    with pytest.raises(Exception):
        feeds.infer_feed_schema(docs).collect()


def test_flatten_structs_made_up_rows(spark):
    from skylog.operators.flatten import flatten_structs

    # Made-up nested rows.
    df = spark.createDataFrame(
        [(1, ((2, "x"), [1, 2]), None), (3, None, "z")],
        "k int, a struct<b:struct<c:int,d:string>,e:array<int>>, f string",
    )
    out = flatten_structs(df)
    assert out.columns == ["k", "a_b_c", "a_b_d", "a_e", "f"]
    assert [tuple(r) for r in out.collect()] == [(1, 2, "x", [1, 2], None), (3, None, None, None, "z")]
    clash = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten_structs(clash)


@pytest.mark.parametrize("folder", FOLDERS)
def test_launch_structs(spark, folder):
    want = []
    for d, i, r in _launch_records(folder):
        links = r.get("links") or {}
        patch = links.get("patch") or {}
        fair = r.get("fairings") or {}
        want.append((d["doc_id"], i, ref.record_id(r), patch.get("small"), fair.get("reused"), r.get("payloads")))
    got = feeds.launch_structs(_docs(spark, folder)).select(
        "doc_id", "pos", "id", "links_patch_small", "fairings_reused", "payloads"
    )
    assert_same_rows(
        [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in got.collect()],
        [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in want],
    )


def test_type_nesting():
    from skylog.functions.json_leaves import type_nesting

    assert type_nesting("BIGINT") == 0
    assert type_nesting("OBJECT<a: BIGINT>") == 1
    assert type_nesting("OBJECT<a: ARRAY<OBJECT<b: STRING>>, c: BOOLEAN>") == 3
    assert type_nesting("OBJECT<`x<y`: BIGINT>") == 1


def test_deep_records_open_every_level(spark):
    from skylog.operators.flatten import record_leaves

    # Made-up records nested ten levels deep, with a scalar record and an empty object.
    deep = '{"a": ' * 10 + "1" + "}" * 10
    rows = [(1, "x", "u", None, 200, f'[{deep}, 7, {{}}, [[["z"]]]]')]
    docs = spark.createDataFrame(rows, "doc_id bigint, feed string, url string, fetched_at timestamp, http_status int, body string")
    recs = feeds.response_records(docs)
    got = sorted((r["pos"], r["path"]) for r in record_leaves(recs, keep=["pos"]).collect())
    assert got == [(0, "_".join(["a"] * 10)), (1, ""), (3, "0_0_0")]
    with pytest.raises(Exception):
        record_leaves(recs, keep=["pos"], max_depth=5).collect()


def test_mixed_kinds_still_open_every_level(spark):
    from skylog.operators.flatten import record_leaves

    # Made-up records where one key is a number in one record and nested in another.
    rows = [(1, "x", "u", None, 200, '[{"a": 1}, {"a": {"b": {"c": [true]}}}]')]
    docs = spark.createDataFrame(rows, "doc_id bigint, feed string, url string, fetched_at timestamp, http_status int, body string")
    got = sorted((r["pos"], r["path"]) for r in record_leaves(feeds.response_records(docs), keep=["pos"]).collect())
    assert got == [(0, "a"), (1, "a_b_c_0")]


def made_up_responses(spark, bodies, feed="launches_latest"):
    rows = [(i, feed, "http://feed", 200, body) for i, body in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id long, feed string, url string, http_status int, body string")
    return docs.selectExpr("*", "timestamp '2026-01-01' AS fetched_at")


@pytest.mark.parametrize("body", ['{"id":"a"}{"id":"b"}', '{"id":"a"} <html>', '{"id":"a"}] [', '{"id":"a"}, 1', "503 Unavailable", ""])
def test_body_with_more_than_one_value_is_refused(spark, body):
    from skylog.sources import feeds

    docs = made_up_responses(spark, [body])
    with pytest.raises(Exception):
        feeds.json_records(docs).collect()
    failed = feeds.failed_responses(docs.selectExpr("* EXCEPT (http_status)", "500 AS http_status"))
    assert [r.body_kind for r in failed.collect()] == ["text"]


def test_every_key_and_level_is_flattened(spark):
    from skylog.sources import feeds

    deep = "1"
    for _ in range(20):
        deep = '{"k":' + deep + "}"
    docs = made_up_responses(spark, ['{"id":"a","new":{"x":1.5,"y z":null},"mix":1}', '{"id":"b","mix":{"m":[2]},"deep":' + deep + "}"])
    wide = feeds.launch_structs(docs)
    assert {"id", "new_x", "new_y z", "mix", "deep" + "_k" * 20} <= set(wide.columns)
    assert {(r.id, r.new_x) for r in wide.collect()} == {("a", 1.5), ("b", None)}
    leaves = {r.path: r.value_number for r in feeds.flatten_leaves(docs).collect()}
    assert leaves["deep" + "_k" * 20] == 1 and leaves["mix_m_0"] == 2


def test_number_written_with_a_fraction_is_a_double(spark):
    from skylog.sources import feeds

    docs = made_up_responses(spark, ['{"a":1.0,"b":100,"c":99999999999999999999,"d":100.0}'])
    types = {r.path: r.column_type for r in feeds.infer_feed_schema(docs).collect()}
    assert types == {"a": "double", "b": "bigint", "c": "bigint", "d": "double"}


def test_bad_time_text_fails_beside_a_missing_time(spark):
    from skylog.functions.times import parse_utc_text, whole_hours_between

    bad = spark.createDataFrame([(None, "soon"), (None, None)], "a string, b string")
    for pair in (("a", "b"), ("b", "a")):
        with pytest.raises(Exception, match="invalid UTC time text"):
            bad.select(whole_hours_between(*pair)).collect()
    with pytest.raises(Exception, match="invalid UTC time text"):
        spark.sql("SELECT '2020-01-01T00:00:00.5Z' AS t").select(parse_utc_text("t")).collect()
