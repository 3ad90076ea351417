"""Operators on documents against plain recomputations of the same invented rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from invented import LOWER, WHITE, prose, words_of
from skylog.llm.line_dedup import LineRuns, drop_common_lines
from skylog.llm.passage_dedup import drop_repeated_passages
from skylog.llm.quality_rules import judged, robust_estimates, with_statistics
from skylog.llm.simhash_dedup import near_duplicate_groups, near_fingerprints


def test_common_lines(documents):
    rows = documents.collect()

    def key(line):
        return line.strip(WHITE).translate(LOWER)

    held = Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")} if k)
    got = {r.doc_id: r for r in drop_common_lines(documents, min_docs=10).collect()}
    dropped = 0
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if not (key(x) and held[key(x)] >= 10)]
        dropped += len(lines) - len(kept)
        assert (got[r.doc_id].text, got[r.doc_id].n_lines) == ("\n".join(kept), len(lines))
    assert dropped == 12 == sum(r.n_dropped for r in got.values())


def test_table_in_one_file_and_many_common_lines(spark, documents, tmp_path, monkeypatch):
    path = f"{tmp_path}/one file"
    documents.coalesce(1).write.parquet(path)
    want = sorted(map(str, drop_common_lines(documents, min_docs=4).collect()))
    monkeypatch.setattr("skylog.llm.line_dedup.BROADCAST_LINES", 0)
    assert sorted(map(str, drop_common_lines(spark.read.parquet(path), min_docs=4).collect())) == want


def test_lines_common_only_over_several_batches(spark, documents, tmp_path):
    batches = [documents.where(f"doc_id % 6 = {i}") for i in range(6)]
    one = {(r.doc_id, r.text) for r in drop_common_lines(documents, 10).collect()}
    assert {(r.doc_id, r.text) for r in drop_common_lines(documents, 10, batches).collect()} == one
    runs = LineRuns(spark, str(tmp_path), min_docs=3, fan_in=2)
    for batch in batches:
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [0, 1, 1]
    assert runs.common_lines().count() == lines_in(documents, 3)


def lines_in(documents, min_docs):
    held = Counter(
        k for r in documents.collect() for k in {x.strip(WHITE).translate(LOWER) for x in (r.text or "").split("\n")} if k
    )
    return sum(n >= min_docs for n in held.values())


def fingerprint(text):
    words = words_of((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, max_bits):
    root = {i: i for i in fps}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in fps:
        for b in fps:
            if a < b and (fps[a] ^ fps[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in fps}


def test_simhash_groups(documents):
    fps = {r.doc_id: fingerprint(r.text) for r in documents.collect()}
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicate_groups(documents).collect()}
    groups = components(fps, 2)
    assert got == {i: (fps[i], groups[i]) for i in fps}
    assert groups[91] == 3 and groups[95] == 93


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_fingerprint_links_in_dense_lists(spark, max_bits):
    drawn = np.random.default_rng(max_bits)
    near = {int(drawn.integers(0, 512)) << 40 | int(drawn.integers(0, 4)) for _ in range(400)}
    fps = sorted(near | {x ^ (1 << 63) for x in list(near)[:50]})
    table = spark.createDataFrame([(x - 2**64 if x >= 2**63 else x,) for x in fps], "fp long")
    got = {tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in near_fingerprints(table, max_bits).collect()}
    assert got == {(a, b) for a in fps for b in fps if a < b and (a ^ b).bit_count() <= max_bits}


def test_repeated_passages(documents):
    first, removed = {}, 0
    got = {r.doc_id: r for r in drop_repeated_passages(documents, window=50).collect()}
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        words, gone = words_of(r.text or ""), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), r.doc_id) < r.doc_id:
                gone.update(range(i, i + 50))
        kept = [w for i, w in enumerate(words) if i not in gone]
        own = got[r.doc_id]
        assert (own.text, own.n_words, own.n_removed) == (" ".join(kept), len(words), len(gone)), r.doc_id
        removed += len(gone)
    assert removed > 3 * 80


def test_statistics(documents):
    got = {r.doc_id: r for r in with_statistics(documents).collect()}
    for r in documents.collect():
        text, own = r.text or "", got[r.doc_id]
        words, runs, seen, repeated = words_of(text), defaultdict(list), set(), 0
        for i in range(len(words) - 7):
            runs[tuple(words[i : i + 8])].append(i)
        in_runs = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        for line in text.split("\n"):
            if words_of(line):
                repeated += line in seen
                seen.add(line)
        assert (own.n_words, own.word_chars) == (len(words), sum(map(len, words)))
        assert (own.n_symbols, own.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), repeated)
        assert own.n_repeat_words == len(in_runs)


def test_outliers_go_and_clean_documents_stay(spark):
    rows = [(i, prose(i, 60 + i % 300), ("en", "de")[i % 2], "s") for i in range(400)]
    # Made-up junk: every word ends in symbols.
    rows += [(1000 + i, prose(i, 80).replace(" ", "### "), "en", "s") for i in range(40)]
    rows += [(2000, prose(1, 19), "en", "s"), (2001, prose(1, 40) + " " + prose(1, 40), "en", "s"), (2002, None, None, None)]
    measured = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: r for r in judged(measured, robust_estimates(measured.cache())).collect()}
    assert all(got[i].kept for i in range(400))
    assert not any(got[i].kept for i in got if i >= 1000)
    assert [i for i in sorted(got) if got[i].base_failed] == [2000, 2001, 2002]


def test_outliers_of_small_groups_go(spark):
    """A small source beside a large one, and a language with few documents."""
    groups = [("en", "large", 300), ("en", "small", 30), ("fi", "small", 20), (None, None, 5)]
    rows, junk = [], set()
    for lang, source, n in groups:
        rows += [(len(rows) + i, prose(len(rows) + i, 60 + i), lang, source) for i in range(n)]
        # Made-up junk: every word ends in symbols.
        junk.add(len(rows))
        rows.append((len(rows), prose(len(rows), 80).replace(" ", "### "), lang, source))
    measured = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).cache()
    for own in (measured, measured.where("lang = 'fi'")):
        got = judged(own, robust_estimates(own)).collect()
        assert {r.doc_id for r in got if not r.kept} == junk & {r.doc_id for r in got}
