"""Invented texts for the tests."""

import random
import re

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su", "ßo", "É") for b in ("na", "rin", "du", "Pe", "vox.", "ti,")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int) -> str:
    """Invented words in lines of ten, the same for the same seed."""
    drawn = random.Random(seed).choices(WORDS, k=n_words)
    return "\n".join(" ".join(drawn[i : i + 10]) for i in range(0, n_words, 10))


def document(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, len(text or ""))


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)
