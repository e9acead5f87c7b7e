"""Benchmark decontamination by templates, which also finds questions asked again with other values.

Words are compared without case and punctuation. Numbers, names (capitalised words, but no common words that open
a sentence) and units after numbers become typed placeholders; 1,200.50 is one number and Anna Maria one name.
Hashes of six-word template windows are looked up among those of the benchmark; each hit aligns a whole benchmark
item with the document. From one of its words on, the item may go on a word or two earlier or later there, so that an
inserted or missing word hides nothing. The item is found if most of its words agree and every replaced value is
replaced in the same way throughout. Items of fewer than six words are found as they are, with all their values.

Only DataFrame functions are used. Benchmark windows are broadcast in blocks of at most ``BLOCK_WINDOWS``, of which
each takes four numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockscope.llm.rows import KEY, key_columns, without

WINDOW = 6

#: Share of an item's words that must agree.
SHARE = 0.8

#: Items of fewer words name something rather than ask, and are not looked for.
SHORTEST = 3

#: By how many words an item's second part may be shifted.
SHIFT = 2

#: Benchmark windows that are broadcast together; larger benchmarks take several passes.
BLOCK_WINDOWS = 1_000_000

UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "degrees")

#: Words that are no names where they open a sentence.
OPENERS = ("A", "After", "All", "An", "And", "Are", "As", "At", "Before", "But", "By", "Can", "Do", "Does", "Each", "Every",
           "Find", "For", "From", "Give", "He", "Her", "His", "How", "I", "If", "In", "Is", "It", "Its", "Let", "No", "Of",
           "On", "One", "Or", "She", "So", "Some", "That", "The", "Their", "Then", "There", "These", "They", "This", "To",
           "We", "What", "When", "Where", "Which", "While", "Who", "Why", "With", "You")

# A placeholder's word starts with its mark and still holds the value. Numbers are told by their first digit.
_NAME, _UNIT, _NUMBER = "\x01", "\x02", "\x03"

#: Joins the parts of one number or name.
_JOINT = "\x04"


def marked_words(text: Column) -> Column:
    """The words of a text in lower case, names and units behind their marks; null counts as empty."""
    names = F.regexp_replace(F.coalesce(text, F.lit("")), r" (?<=[\p{Ll}\p{N},] )(?=\p{Lu})", f" {_NAME}")
    names = F.regexp_replace(names, rf"(?<=^|\n|[.!?]\s)(?=\p{{Lu}})(?!(?:{'|'.join(OPENERS)})\b)", _NAME)
    names = F.regexp_replace(names, rf" {_NAME}(?<={_NAME}[\p{{L}}\p{{M}}'-]{{1,40}} {_NAME})", _JOINT)
    numbers = F.regexp_replace(names, r"[.,](?<=[0-9][.,])(?=[0-9])", _JOINT)
    units = F.regexp_replace(numbers, rf" (?<=[0-9] )(?=(?:{'|'.join(UNITS)})\b)", f" {_UNIT}")
    return F.array_remove(F.split(F.lower(F.regexp_replace(units, r"[\s\p{Punct}]+", " ")), " "), "")


def template(word: Column) -> Column:
    """A word's placeholder, or the word itself. All marks and digits sort before the colon."""
    return F.when(word >= ":", word).when(word < _NUMBER, F.substring(word, 1, 1)).otherwise(_NUMBER)


def plain(word: Column) -> Column:
    """A word without its mark."""
    return F.when(word < _NUMBER, F.substring(word, 2, 1 << 30)).otherwise(word)


def _windows(words: Column, size: int = WINDOW) -> Column:
    """Hashes of the windows of ``size`` words that start at each word."""
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, size)))


def _hits(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Document windows found among benchmark windows, each with its item's form, its start and the words near it."""
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    start = F.col("number") - F.col("offset")
    first = F.greatest(start - SHIFT, F.lit(0))
    found = [words.join(F.broadcast(windows.where(F.pmod("window", F.lit(blocks)) == block)), "window").select(
        *KEY, "form", start.alias("start"), (start - first).alias("ahead"),
        F.slice("words", first + 1, F.col("length") + 2 * SHIFT).alias("near")) for block in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _agreement(asked: Column, given: Column) -> Column:
    """1 where two words, or the kinds of value they stand for, are equal, else 0."""
    same = (template(asked) == template(given)) | (plain(asked) == plain(given))
    return F.when(same, 1).otherwise(0)


def _best_alignments(hits: DataFrame, items: DataFrame) -> DataFrame:
    """``share`` and ``start`` of every item that agrees with a document, with or without a shift at its best place."""
    shifts = [(0, 0)] + [pair for d in range(1, SHIFT + 1) for pair in ((0, d), (0, -d), (d, 0), (-d, 0))]
    length = F.size("item")
    each = F.sequence(F.lit(0), length - 1)
    placed = hits.join(items, "form").withColumn("shift", F.explode(F.array(
        *[F.struct(F.lit(a).alias("left"), F.lit(b).alias("right")) for a, b in shifts])))

    def given(side: str) -> Column:
        return F.transform(each, lambda i: F.get("near", i + F.col("ahead") + F.col(f"shift.{side}"))).alias(side)

    placed = placed.select("*", given("left"), given("right"))
    # The words before the cut are taken from the left shift; it lies where that gains most.
    gain = F.zip_with(F.zip_with("item", "left", _agreement), F.zip_with("item", "right", _agreement), lambda x, y: x - y)
    none = F.struct(F.lit(0).alias("at"), F.lit(0).alias("sum"), F.lit(0).alias("best"), F.lit(0).alias("cut"))
    cut = F.aggregate(gain, none, lambda a, x: F.struct(
        (a["at"] + 1).alias("at"), (a["sum"] + x).alias("sum"), F.greatest(a["best"], a["sum"] + x).alias("best"),
        F.when(a["sum"] + x > a["best"], a["at"] + 1).otherwise(a["cut"]).alias("cut")))["cut"]
    placed = placed.withColumn("cut", cut).withColumn("pairs", F.arrays_zip(F.col("item").alias("asked"), F.concat(
        F.slice("left", 1, F.col("cut")), F.slice("right", F.col("cut") + 1, length)).alias("given")))
    equal = placed.withColumn("equal", F.filter("pairs", lambda p: _agreement(p["asked"], p["given"]) == 1))
    values = F.array_distinct(F.filter("equal", lambda p: p["asked"] < ":"))
    consistent = F.size(values) == F.size(F.array_distinct(F.transform(values, lambda p: p["asked"])))
    begin = F.col("start") + F.when(F.col("cut") > 0, F.col("shift.left")).otherwise(F.col("shift.right"))
    return (equal.where((F.size("equal") >= SHARE * length) & consistent)
            .select(*KEY, "item_id", "unnamed", begin.alias("start"), (F.size("equal") / length).alias("share")))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, start, share``: the benchmark items that each document contains.

    ``start`` is the item's first word in the document, from 0; of several places the one with the largest
    share counts, then the first. Items of fewer than ``SHORTEST`` words, null texts among them, are never found;
    nor are longer ones that are changed within every six words. Repeated rows give one result. Items without an
    id are told apart by their text.
    """
    # In lower case an item has no names; that form finds its lower-cased copies.
    items = (benchmark.select("item_id", F.when(F.col("item_id").isNull(), F.xxhash64("text")).alias("unnamed"),
                              F.explode(F.array(F.col("text"), F.lower("text"))).alias("text"))
             .select("item_id", "unnamed", marked_words(F.col("text")).alias("item")).distinct()
             .withColumn("form", F.xxhash64("item_id", "unnamed", "item")))
    words = documents.select(*key_columns(), marked_words(F.col("text")).alias("words"))

    def windows(of: DataFrame, array: str, by: Callable[[Column], Column], size: int, names: tuple[str, str],
                *kept: str) -> DataFrame:
        # Outer, or else Spark computes all windows a second time to filter out rows without any.
        return (of.withColumn("forms", F.transform(array, by)).withColumn("windows", _windows(F.col("forms"), size))
                .select(*kept, F.posexplode_outer("windows").alias(*names)))

    long_items = items.where(F.size("item") >= WINDOW).withColumn("length", F.size("item"))
    hits = _hits(windows(words, "words", template, WINDOW, ("number", "window"), *KEY, "words"),
                 windows(long_items, "item", template, WINDOW, ("offset", "window"), "form", "length"))
    # All hits of one place tell the same.
    hits = hits.groupBy(*KEY, "form", "start").agg(F.first("ahead").alias("ahead"), F.first("near").alias("near"))
    found = _best_alignments(hits, items)

    short = items.where(F.size("item").between(SHORTEST, WINDOW - 1)).withColumn("length", F.size("item"))
    for size in sorted(r["length"] for r in short.select("length").distinct().collect()):
        same = _hits(windows(words, "words", plain, size, ("number", "window"), *KEY, "words"),
                     windows(short.where(F.col("length") == size), "item", plain, size, ("offset", "window"),
                             "form", "length"))
        found = found.unionByName(same.join(items, "form").select(
            *KEY, "item_id", "unnamed", "start", F.lit(1.0).alias("share")))
    return (found.groupBy(*KEY, "item_id", "unnamed")
            .agg(F.max(F.struct("share", (-F.col("start")).alias("back"))).alias("best"))
            .select(*KEY, "item_id", (-F.col("best.back")).alias("start"), F.col("best.share").alias("share")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with all their columns."""
    return without(documents, find_benchmark_items(documents, benchmark))
