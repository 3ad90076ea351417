"""What the jobs return, against plain recomputations of the same invented tables. Verdicts and
scores that have no plain recomputation are held to their bounds."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from invented import LOWER, WHITE, document, prose, words_of
from test_collocations import counted
from test_document_operators import components, fingerprint
from test_other_operators import PATTERNS, base_spans
from tokenizers import Tokenizer

from skylog.llm import jobs


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up contact data; the first card number passes Luhn, the second does not.
CONTACTS = [
    "Write to ann.lee@mail.example.org or call +44 (20) 7946-0958 today.",
    "Card 4111 1111 1111 1111, not 4111 1111 1111 1112, from 10.0.0.255 and 10.0.0.256",
    "é😀 a@b.c 1.2.3.4",
]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [document(200 + i, text) for i, text in enumerate(CONTACTS)]
    rows += [document(210 + i, "the New York office, " * 40 + prose(300 + i, 9), "de") for i in range(4)]
    rows += [document(220, "ka " * 30), document(221, "Zwölf Boxkämpfer jagen <|endoftext|> Viktor", "de")]
    documents.unionByName(spark.createDataFrame(rows, documents.schema)).write.parquet(f"{folder}/documents.parquet")
    pages = [(i, f"http://a/{i}", prose(i % 5, 30)) for i in range(5, 20)] + [(1, "b", "short"), (2, "b", "short"), (3, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    items = spark.createDataFrame([(7, prose(11, 25)), (8, prose(4_000, 25))], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def rows_of(frame, columns):
    """The job's rows by their first column, which has no repeats."""
    assert frame.columns[: len(columns)] == columns
    rows = [tuple(r)[: len(columns)] for r in frame.collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_line_dedup(spark, tables, texts):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    held = Counter(k for text in texts.values() for k in {key(x) for x in text.split("\n")} if k)
    want = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert rows_of(jobs.line_dedup(spark, tables), ["doc_id", "n_lines", "n_dropped", "kept_sha256"]) == want


def test_simhash_near_duplicates(spark, tables, texts):
    fps = {i: fingerprint(text) for i, text in texts.items()}
    groups = components(fps, 2)
    got = rows_of(jobs.simhash_near_duplicates(spark, tables), ["doc_id", "fingerprint", "component_id"])
    assert got == {i: (f"{fps[i]:016x}", groups[i]) for i in texts}


def test_quality_rules(spark, tables, texts):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    frame = jobs.quality_rules(spark, tables)
    want = {}
    for i, text in texts.items():
        words, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        want[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
    assert rows_of(frame.select(*names), names) == want
    kept = {r.doc_id for r in frame.where("kept").collect()}
    assert kept and not any(want[i][-1] for i in kept)


def test_personal_data(spark, tables, texts):
    kinds = list(PATTERNS)
    columns = ["doc_id", *[f"n_{kind}" for kind in kinds], "base_sha256", "spans"]
    got = rows_of(jobs.personal_data(spark, tables), columns)
    assert set(got) == set(texts)
    for i, text in texts.items():
        spans = sorted(base_spans(text), key=lambda s: (s[1], kinds.index(s[0])))
        joined = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(s[0] for s in spans)
        assert got[i][:5] == (*[counts[kind] for kind in kinds], sha256(",".join(joined)))
        assert set(joined) <= set(got[i][5].split(","))
    assert [got[200 + i][:4] for i in range(3)] == [(1, 0, 0, 1), (0, 1, 1, 0), (1, 1, 0, 0)]


def test_repeated_passages(spark, tables, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words, gone = words_of(texts[i]), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), sha256(kept))
    assert rows_of(jobs.repeated_passages(spark, tables), ["doc_id", "n_words", "n_removed", "kept_sha256"]) == want


def test_language_identification(spark, tables, texts):
    got = rows_of(jobs.language_identification(spark, tables), ["doc_id", "held_out", "lang_pred", "score"])
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    for i, (_, lang, score) in got.items():
        assert (lang == "und") == (not any(c.isalpha() for c in texts[i]))
        assert lang in ("en", "de", "und") and 0 <= score <= 1
    assert {got[i][1] for i in range(210, 214)} == {"de"} and got[5][1] == "en"


def test_token_counts(spark, tables, texts, tokens):
    sizes = {i: (len(text.encode()), len(tokens(text))) for i, text in texts.items()}
    got = rows_of(jobs.token_counts(spark, tables), ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    assert got == {i: (*size, size[1] > 2048) for i, size in sizes.items()}
    assert {r[2] for r in got.values()} == {True, False}


def test_curve_packing(spark, tables, texts, tokens):
    frame = jobs.curve_packing(spark, tables)
    assert frame.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in frame.collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = np.array([*tokens(texts[i]), 2], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


def test_phrase_collocations(spark, tables):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    frame = jobs.phrase_collocations(spark, tables)
    assert frame.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = counted(rows, 100, 2000, 5)
    assert "the new york office" in {r[2] for r in want}
    assert sorted(map(tuple, frame.collect())) == want


def test_web_archive_round_trip(spark, tables):
    first, want = {}, {}
    for r in sorted(spark.read.parquet(f"{tables}/pages.parquet").collect()):
        raw = (r.html or "").encode()
        response = first.setdefault(raw, r.page_id) if len(raw) >= 100 else r.page_id
        kind = ("response", None) if response == r.page_id else ("revisit", response)
        want[r.page_id] = (len(raw), hashlib.sha256(raw).hexdigest(), *kind)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert rows_of(jobs.web_archive_round_trip(spark, tables), columns) == want
    assert Counter(r[2] for r in want.values()) == {"response": 8, "revisit": 10}


def test_chat_digests(spark):
    # Made-up turns, one of which imitates the template.
    turns = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 3, "assistant", None), (2, 1, "assistant", "<|im_end|>é"), (3, None, None, "x")]
    got = rows_of(
        jobs.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")),
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
    )
    want = {1: (3, "user\na\nassistant\nb\nassistant\n\n", "b"), 2: (1, "assistant\n<|im_end|>é\n", "<|im_end|>é"), 3: (1, "\nx\n", "")}
    assert {i: r[:4] for i, r in got.items()} == {i: (n, sha256(t), len(loss), sha256(loss)) for i, (n, t, loss) in want.items()}
    assert all(got[i][4] > len(want[i][1]) for i in want)


def test_benchmark_leaks(spark, tables):
    found = jobs.benchmark_leaks(spark, tables).collect()
    assert {(r.doc_id, r.item_id, r.found) for r in found} == {(11, 7, 1.0)}
