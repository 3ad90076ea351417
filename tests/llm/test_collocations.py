"""Phrase mining against counting every phrase in plain Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from invented import DOCUMENTS, LOWER, document

from skylog.llm.collocations import _counted, _parsed, collocations

WORDS = ["a", "B", "cé", "de", "the", "NEW", "york", "of", "is", "ß"]


def invented_text(seed, n):
    """Words of a small vocabulary with white space and punctuation between them."""
    drawn = random.Random(seed)
    gaps = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", " ;\x0b"]
    return "".join(drawn.choices(WORDS, weights=range(10, 0, -1))[0] + drawn.choice(gaps) for _ in range(n))


def counted(documents, min_count, per_language, longest):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        held = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, cut = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:per_language], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts(spark):
    passage = invented_text(500, 300)
    rows = [document(i, invented_text(i, 5 * i) + passage * (i % 3), ["en", "de", None][i % 3]) for i in range(60)]
    rows += [document(None, None), document(61, ""), document(62, " \n.,"), document(63, "one"), document(64, "the " * 3_000)]
    rows += [document(65, passage)] * 20
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.mark.parametrize(("min_count", "per_language", "longest"), [(5, 2000, 5), (20, 7, 5), (40, 50, 3), (30, 50, 2)])
def test_phrases_counted_one_by_one(texts, min_count, per_language, longest):
    got = collocations(texts, min_count, per_language, longest).collect()
    rows = [(r.text, r.lang) for r in texts.collect()]
    want = counted(rows, min_count, per_language, longest)
    assert len(want) > 5
    assert sorted(map(tuple, got)) == want


def test_counts_beyond_64_bits(spark):
    # 40,000 copies of one text: 1000 * a * n passes a trillion, and all meet as one chunk.
    row = spark.range(40_000).selectExpr("id AS doc_id", "'x y z' AS text", "'en' AS lang", "'own' AS chunk", "'own' AS phrase")
    got = collocations(row, 100).collect()
    assert [tuple(r) for r in got] == [("en", 1, "x y z", 40_000, 40_000, 40_000, 120_000, 3_000)]


def test_no_documents(no_documents):
    assert collocations(no_documents).collect() == []


def peak_memory(parts):
    tracemalloc.start()
    for _ in parts:
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_does_not_grow_with_the_batch():
    text = invented_text(7, 2_000).encode()

    def parsing(n):
        return _parsed(iter([pa.record_batch([["en"] * n, [text] * n], ["lang", "text"])]), 5)

    def counting(n):
        columns = [["en"] * n, [text] * n, [1_000] * n, [1] * n]
        return _counted(iter([pa.record_batch(columns, ["lang", "chunk", "n_own", "times"])]), range(1, 2), [])

    few, many = 4_000_000 // len(text), 16_000_000 // len(text)
    assert peak_memory(parsing(many)) < 1.5 * peak_memory(parsing(few))
    assert peak_memory(counting(many)) < 1.5 * peak_memory(counting(few))
