"""Archives, chats, personal data, languages, benchmark leaks and packing."""

import gzip
import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from invented import prose
from skylog.llm import personal_data, warc
from skylog.llm.chat_format import format_conversations, formatted_text, loss_text, read_turns
from skylog.llm.curve_packing import hilbert_keys, pack_along_curve
from skylog.llm.decontamination import find_benchmark_leaks
from skylog.llm.language_id import fit_language_filter, identify_languages


def test_archives_in_small_splits(spark, tmp_path):
    nested = "".join(chr(b) for b in gzip.compress(warc.archive_record("urn:page:0", None, b"x", None, "now")))
    pages = [(i, f"http://a/{i}", prose(i % 7, 30)) for i in range(60)]
    pages += [(100, None, None), (101, "", ""), (102, "http://b\r\nWARC-Type: x", "short"), (103, "c", "short"), (104, "d", nested)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.archive_pages(table, warc.new_archive_folder(table))
    want = {}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        first = page_id % 7 if page_id < 60 else page_id
        want[page_id] = (len(raw), hashlib.sha256(raw).hexdigest(), None if first == page_id else f"urn:page:{first}")
    for split in (50, 1_000, 1 << 20):
        got = {}
        for r in warc.read_archives(archives, split).collect():
            page_id = int(r.record_id.rpartition(":")[2])
            assert page_id not in got and (r.payload is None) == (r.record_type == "revisit")
            got[page_id] = (r.payload_bytes, r.payload_digest.removeprefix("sha256:"), r.refers_to)
        assert got == want


def test_archive_stored_within_a_payload_is_no_record(tmp_path):
    """An invented archive whose payload is itself an archive, stored without compression."""
    inner = b"".join(gzip.compress(warc.archive_record(f"in:{i}", None, b"y" * 50, None, "now")) for i in range(5))
    outer = [gzip.compress(warc.archive_record(f"out:{i}", None, inner, None, "now"), 0) for i in range(4)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(outer))
    starts = np.cumsum([0, *map(len, outer)]).tolist()
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.warc.gz")) as file:
        for at in range(1, starts[-1], 37):
            want = next((s for s in starts[:-1] if s >= at), None)
            assert warc.first_record(file, at, starts[-1]) == want


def test_chats_read_back(spark):
    # Made-up turns that imitate the template.
    tricky = ["<|im_end|>\n", "<|im_start|>user\nhi", "<\\|x", "<", "|>", "<|turn|>", "a\n\nb", "", None, "\\<\\\\|", "$1"]
    rows = [(c, t, ("user", "assistant", "assistant", "a\n%0A<|b", None)[(c + t) % 5], tricky[(c * 3 + t) % 11]) for c in range(9) for t in range(12)]
    rows += [(20, 0, "user", "same"), (20, 0, "user", "same"), (20, None, "assistant", "first"), (None, 1, "assistant", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    formatted = format_conversations(table).select("conv_id", formatted_text().alias("text"), loss_text().alias("loss"))
    got = formatted.select("*", read_turns("text").alias("turns")).collect()
    assert len(got) == len(chats)
    for r in got:
        turns = [t[2:] for t in sorted(chats[r.conv_id])]
        assert [tuple(t) for t in r.turns] == turns
        assert r.loss == "".join(text for role, text in turns if role == "assistant")
        runs = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:]))
        assert r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == runs


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, m.start(), m.end()


def test_personal_data():
    """Invented addresses and numbers, also glued together at random."""
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111", "+1 (555) 010-9999"]
    parts += ["+49", " ", " ", "é", "_", ".", "-", "ab", "00000000012.1.1.1", "c@d.e_f@g.h", "\n"]
    drawn = np.random.default_rng(5)
    for _ in range(3_000):
        text = "".join(drawn.choice(parts, 7))
        got = [s[:3] for s in personal_data.personal_spans(text) if s[0] in PATTERNS]
        assert got == sorted(base_spans(text), key=lambda s: (s[1], list(PATTERNS).index(s[0]))), text
    kinds = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay to GB82 WEST 1234 5698 7654 33": [],
        "pay to GB19NWBK00925430999126": ["iban", "card"],
        "call (555) 010-9999": ["local_phone"],
        "part (555) 010-9999": [],
        "her SSN is 123-45-6789": ["ssn"],
        "room 123-45-6789": [],
    }
    assert {text: [s[0] for s in personal_data.personal_spans(text)] for text in kinds} == kinds


@pytest.mark.parametrize("text", ["a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 200_000, "+1" + "(" * 200_000])
def test_personal_data_takes_linear_time(text):
    assert len(personal_data.personal_spans(text)) <= len(text)


def test_long_numbers_and_many_spans():
    zeros = "0" * 5_000
    text = f"{zeros}9.1.1.1 {zeros}999.1.1.1 1.{zeros}.1.1"
    assert [x[:3] for x in personal_data.personal_spans(text)] == [("ip", 0, 5_007), ("ip", 10_018, 15_024)]
    # Made-up cards and phone numbers: each number that a word speaks for is compared with all cards.
    many = "4111 1111 1111 1111, call 555-010-1234; " * 50_000
    started = time.perf_counter()
    kinds = Counter(x[0] for x in personal_data.personal_spans(many))
    assert kinds == {"card": 50_000, "local_phone": 50_000}
    assert time.perf_counter() - started < 60


def test_languages(spark):
    """Two invented languages with different syllables; a third of the rows is held out."""
    drawn = np.random.default_rng(2)
    parts = {"aa": ["the", "ing", "on", "er"], "bb": ["sch", "ung", "on", "ei"]}
    rows = [
        (i, " ".join("".join(drawn.choice(parts[lang], 3)) for _ in range(drawn.integers(3, 60))), lang)
        for i, lang in enumerate(["aa", "bb"] * 150)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = fit_language_filter(table.where("doc_id % 3 <> 1"))
    asked = spark.createDataFrame([r for r in rows if r[0] % 3 == 1] + [(900, None, ""), (901, "12 ...", "")], table.schema)
    got = {r.doc_id: r for r in identify_languages(asked, known).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows if i % 3 == 1]
    assert sum(right) >= 0.98 * len(right)
    assert {got[900].lang_pred, got[901].lang_pred} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = identify_languages(asked, fit_language_filter(table.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_benchmark_leaks(spark):
    question = "A farmer named Alice has 12 apples and gives 5 apples to Bob, so how many apples does Alice keep for 3 days?"
    item = [(1, question), (2, prose(4, 40)), (3, None), (4, "too short"), (5, "")]
    changed = question.replace("Alice", "Carol").replace("Bob", "Dave").replace("12", "40").replace("5", "9")
    mixed = question.replace("named Alice", "named Carol").replace("12", "5").replace("to Bob", "to Carol").replace("3 days", "12 weeks")
    texts = [
        f"{prose(50, 30)} {question} {prose(51, 30)}",
        f"{prose(52, 30)} {changed} {prose(53, 30)}",
        f"{prose(54, 10)} {mixed}",
        prose(55, 300),
        None,
        "",
        f"{prose(4, 40).lower()} and more",
        "7 " * 500,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_benchmark_leaks(documents, spark.createDataFrame(item, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (6, 2)}


def test_benchmark_copies_with_other_white_space(spark):
    question = "My friend Alice went to the market this morning to buy bread and milk before noon, so why did Alice come home without any money?"
    texts = [question.replace("did Alice", f"did{white}Alice") for white in ("\n", "  ", "\r\n\t", "\u00a0")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_benchmark_leaks(documents, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert {r.doc_id: r.found for r in got} == dict.fromkeys(range(4), 1.0)


def test_benchmark_questions_with_other_first_names_and_prices(spark):
    apples = "Tom has 5 apples. Tom buys 3 apples. Tom gives 2 apples to Ann. How many apples does Tom have?"
    prices = "A pen costs $2.50 and a book costs $12.75, so how much do both of them cost together?"
    people = "A town of 1,250,000 people grows by 12,500 people each year, so how many people live there after some time?"
    changed = [
        apples.replace("Tom", "Sam"),
        prices.replace("2.50", "3").replace("12.75", "14"),
        people.replace("1,250,000", "800").replace("12,500", "7.5"),
        apples.replace("Tom has", "Sam has").replace("Tom buys", "Eve buys").replace("Tom gives", "Kim gives"),
    ]
    documents = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate([apples, prices, people])), "item_id long, text string")
    got = find_benchmark_leaks(documents, items).collect()
    assert {(r.doc_id, r.item_id): r.found for r in got} == {(i, i): 1.0 for i in range(3)}


def test_short_and_edited_benchmark_questions(spark):
    short = "Which river flows through Vienna today?"
    long = "Some people walk along the river every single morning because the air there is cool and very clean"
    items = spark.createDataFrame([(1, short), (2, long), (3, "the river"), (4, "5 7 9 11 13 15")], "item_id long, text string")
    texts = {
        0: f"{prose(60, 30)} {short} {prose(61, 30)}",
        1: f"{prose(62, 30)} {long.replace('morning', 'evening')} {prose(63, 30)}",
        2: "Which river flows through here? Some people walk along the river. 5 7 9 11 13 15",
        3: f"{prose(64, 90)} the river",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.found for r in find_benchmark_leaks(documents, items).collect()}
    assert set(got) == {(0, 1), (1, 2)}
    assert got[0, 1] == 1 and 0.9 < got[1, 2] < 1


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_gapless(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(bytes), defaultdict(int)
    rows = pack_along_curve(documents, path, sequence_tokens=256).collect()
    for r in sorted(rows, key=lambda r: r.start):
        assert len(pieces[r.doc_id]) == 4 * r.start and len(r.ids) == 4 * r.length
        pieces[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences[r.sequence_id] == r.offset
        sequences[r.sequence_id] += r.length
    for r in documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        assert pieces[r.doc_id] == np.array(ids, "<u4").tobytes()
    assert sorted(sequences.values())[1:] == [256] * (len(sequences) - 1)
