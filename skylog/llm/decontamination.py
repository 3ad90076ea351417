"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names (capitalised words) and units after numbers are
replaced by typed placeholders. A capitalised word that starts a sentence may be a name or
not, so runs with one are looked up both ways. Runs of template words are hash-joined
with those of the benchmark. Where enough of a question meets a document, what stands in
its slots is compared: a re-parameterised question puts the same new value wherever the
same old one stood. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylog.llm.stored import new_folder, stored

NAME, NUMBER, UNIT = "\u0001", "0", "\u0002"
# Marks of a capitalised word that starts a sentence, and of a point or comma within a number.
FIRST, POINT = "\u0003", "\u0004"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms lb lbs pound pounds "
    "ounce ounces ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day "
    "days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh"
).split()
# Benchmark runs up to this many are sent to every executor: 24 bytes each, so 48 MB.
BROADCAST_RUNS = 2_000_000


def marked_words(text: Column) -> Column:
    """The words of ``text``, joined by single spaces. ``NAME`` leads names, and ``FIRST``
    capitalised words that start a sentence, which may be names."""
    # Single spaces are left alone: replacing them by themselves takes most of the time.
    words = F.regexp_replace(text, r"[\p{Z}\p{Cc}]{2,}|[\p{Z}\p{Cc}&&[^ ]]", " ")
    words = F.regexp_replace(words, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},] )", NAME)
    words = F.regexp_replace(words, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", FIRST)
    words = F.regexp_replace(words, r"[.,](?=\p{N})(?<=\p{N}.)", POINT)
    kept = rf"\p{{L}}\p{{N}}{NAME}{FIRST}{POINT}"
    return F.trim(F.regexp_replace(words, rf"[^{kept}]{{2,}}|[^{kept} ]", " "))


def plain(words: Column) -> Column:
    """``marked_words`` in lower case without marks of names."""
    return F.lower(F.translate(words, NAME + FIRST, ""))


def template(words: Column) -> Column:
    """``marked_words`` with placeholders, word by word; those led by ``FIRST`` stay."""
    slots = F.regexp_replace(F.regexp_replace(words, rf"{NAME}\S+", NAME), rf"\p{{N}}(?<!\S.)[\p{{N}}{POINT}]*(?!\S)", NUMBER)
    return F.regexp_replace(F.lower(slots), rf"{NUMBER} (?<!\S{NUMBER} )(?:{'|'.join(UNITS)})(?!\S)", f"{NUMBER} {UNIT}")


def readings(run: Column, of: Callable[[Column], Column]) -> Column:
    """``of`` each reading of a run: words that start a sentence as words, and as names."""
    both = F.array(of(F.replace(run, F.lit(FIRST), F.lit(""))), of(F.regexp_replace(run, rf"{FIRST}[^ ]++", NAME)))
    return F.when(F.contains(run, F.lit(FIRST)), both).otherwise(F.array(of(run)))


def runs(words: Column, run_words: int) -> Column:
    """Every run of ``run_words`` words, one starting at each word that has enough after it."""
    return F.regexp_extract_all(words, F.lit(rf"(?=([^ ]++(?: [^ ]++){{{run_words - 1}}}))[^ ]++"), F.lit(1))


def _is_slot(word: Column) -> Column:
    return word.isin(NAME, NUMBER, UNIT)


def covered_words(places: Column, size: Column) -> Column:
    """How many words the runs of ``size`` words at ``places`` cover together."""

    def longer(seen: Column, at: Column) -> Column:
        again = F.greatest(seen["end"] - at, F.lit(0))
        return F.struct((seen["n"] + size - again).alias("n"), (at + size).alias("end"))

    return F.aggregate(F.sort_array(places), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), longer, lambda seen: seen["n"])


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    run_words: int = 8,
    min_found: float = 0.5,
    min_consistent: float = 0.75,
    min_words: int = 5,
) -> DataFrame:
    """Pairs ``(doc_id, item_id, found)`` of documents and the benchmark items they hold.

    ``found`` is the share of the item's words that lie in runs of ``run_words`` template words
    which the document has too, in places where the slots agree; pairs from ``min_found`` on are
    returned. An item with fewer words is one run. Slots agree if at least the share
    ``min_consistent`` of old and new values belong to one partner each. Runs with fewer than
    half of their words outside slots do not count.

    Null or empty texts match nothing, and neither do items of fewer than ``min_words`` words,
    which are common phrases. Rows with the same doc_id are one document, and so are those
    without any.
    """
    folder = new_folder(documents.sparkSession, "decontamination")
    items = benchmark.where("text is not null").select("item_id", marked_words(F.col("text")).alias("words")).distinct()
    items = items.withColumn("template", template(F.col("words")))
    # Copies are often written in one case, where no word looks like a name.
    templates = F.array("template", template(plain(F.col("words"))))
    variants = items.select("item_id", F.explode(templates).alias("template"))
    n_words = F.size(F.split("template", " "))
    variants = variants.where(n_words >= min_words).withColumn("size", F.least(n_words, F.lit(run_words)))
    places = F.when(F.col("size") < run_words, F.array("template")).otherwise(runs(F.col("template"), run_words))
    item_runs = variants.select("item_id", "size", F.posexplode(places).alias("item_at", "run"))
    item_runs = item_runs.select("item_id", "size", "item_at", F.explode(readings(F.col("run"), lambda r: r)).alias("run")).distinct()
    literal = F.size(F.filter(F.split("run", " "), lambda w: ~_is_slot(w)))
    item_runs = item_runs.where(literal >= F.col("size") / 2).select("item_id", "size", "item_at", F.xxhash64("run").alias("run"))
    item_runs = stored(item_runs, folder, "item-runs")
    whole = item_runs.groupBy("item_id").agg(F.collect_set("item_at").alias("places"), F.max("size").alias("size"))
    whole = whole.select("item_id", covered_words(F.col("places"), F.col("size")).alias("n_words"))

    def runs_of(size: int) -> DataFrame:
        own = documents.select("doc_id", F.posexplode(runs(template(marked_words(F.col("text"))), size)).alias("at", "run"))
        return own.select("doc_id", "at", F.explode(readings(F.col("run"), F.xxhash64)).alias("run"))

    # Texts are cut into shorter runs only if there are items as short as that.
    sizes = [r["size"] for r in item_runs.select("size").distinct().collect()]
    own = reduce(DataFrame.unionByName, map(runs_of, sizes or [run_words]))
    few = item_runs.count() <= BROADCAST_RUNS
    met = own.join(F.broadcast(item_runs) if few else item_runs, "run")
    # All runs of one copy have the same shift between document and item.
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    copies = met.groupBy("doc_id", "item_id", shift).agg(
        F.collect_set("item_at").alias("places"),
        F.max("size").alias("size"),
        F.min("item_at").alias("first"),
        F.max(F.col("item_at") + F.col("size")).alias("last"),
    )
    copies = copies.withColumn("n", covered_words(F.col("places"), F.col("size"))).drop("places", "size")
    copies = stored(copies, folder, "copies")

    texts = documents.select(F.col("doc_id").alias("_doc_id"), "text")
    there = copies.join(texts, copies["doc_id"].eqNullSafe(texts["_doc_id"])).join(items, "item_id")

    def part(words: Column, start: Column) -> Column:
        return F.slice(F.split(words, " "), start + 1, F.col("last") - F.col("first"))

    there = there.select(
        "doc_id",
        "item_id",
        "n",
        part(plain(marked_words(F.col("text"))), F.col("first") + F.col("shift")).alias("new"),
        part(plain(F.col("words")), F.col("first")).alias("old"),
        part(F.col("template"), F.col("first")).alias("kind"),
    )

    def filled(s: Column) -> Column:
        return _is_slot(s["kind"]) | (s["kind"].startswith(FIRST) & (s["old"] != s["new"]))

    slots = F.transform(F.filter(F.arrays_zip("kind", "old", "new"), filled), lambda s: F.struct(s["old"], s["new"]))
    there = there.select("doc_id", "item_id", "n", F.array_distinct(slots).alias("slots"))

    def distinct_values(side: str) -> Column:
        return F.size(F.array_distinct(F.col("slots")[side]))

    agree = F.least(distinct_values("old"), distinct_values("new")) >= min_consistent * F.size("slots")
    found = there.where(agree).groupBy("doc_id", "item_id").agg(F.sum("n").alias("n")).join(whole, "item_id")
    share = F.least(F.lit(1.0), F.col("n") / F.col("n_words"))
    return found.select("doc_id", "item_id", share.alias("found")).where(F.col("found") >= min_found)
