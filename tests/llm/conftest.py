import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from invented import DOCUMENTS, document, prose

# Python workers import the library too; they take their path from the session's start.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents: copies, near copies, shared lines and passages, and odd rows."""
    passage, line = prose(1000, 80), "A line that Many share"
    rows = [document(i, prose(i, 40 + 7 * (i % 9))) for i in range(60)]
    rows += [document(60 + i, f"{prose(60 + i, 30)}\n  {line.upper() if i % 2 else line}\t\n{prose(90 + i, 20)}") for i in range(12)]
    rows += [document(80 + i, f"{prose(80 + i, 25)} {passage} {prose(81 + i, 25)}") for i in range(4)]
    rows += [document(90, prose(3, 61)), document(91, prose(3, 61)), document(92, prose(3, 61) + " end")]
    rows += [document(93, ""), document(94, None), document(95, " \t\n\x0b \n"), document(96, "one"), document(97, "x" * 50_000)]
    rows += [document(98, prose(7, 3_000) + "\n" + prose(7, 3_000)), document(99, prose(5, 60), None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """Rows without an id and repeated rows, with columns named like those that operators use."""
    rows = [document(None, prose(200, 60)), document(None, None), document(3, prose(3, 61)), document(3, prose(3, 61))]
    odd = documents.limit(0).unionByName(spark.createDataFrame(rows, DOCUMENTS))
    names = ["n_lines", "_dropped", "kept", "row", "fp", "x", "centre", "n_words", "line", "words", "low", "spans"]
    return odd.selectExpr("*", *[f"'own' AS {name}" for name in names])


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
