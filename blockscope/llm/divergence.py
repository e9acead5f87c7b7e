"""How far the sources of a language differ in their words, and which words tell a source apart.

Copied texts are counted before they are read: identical texts of a language become one row with the number of
copies per source, each is split into terms once, and its counts are added as often as it occurs. Every source then
gives each term a smoothed probability. Two sources are compared through the terms that at least one of them has;
all other terms of the language add the same amount each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockscope.llm.text_arrays import split_pieces, text_slices
from blockscope.session import fresh_dir

#: A term counts if at least this many of its language's documents hold it.
FEWEST_DOCUMENTS = 10

#: Terms reported per source.
TOP_TERMS = 10

#: Everything in ASCII but letters separates terms.
BREAKS = bytes(c for c in range(128) if not chr(c).isalpha())

#: Texts are counted in slices of this many bytes; larger ones repeat fewer terms.
SLICE_BYTES = 16 << 20

COUNTS = "lang string, source string, term string, docs long, n long"


def _or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``lang, text, source, rows``: how often each source has a text; equal texts of a language are neighbours.

    Copies are added up before the texts are shuffled, so that a text with very many of them is no burden.
    """
    def add_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            distinct = pa.Table.from_batches([part]).group_by(["lang", "text", "source"]).aggregate([([], "count_all")])
            yield from distinct.rename_columns(["lang", "text", "source", "rows"]).to_batches()

    return (documents.select(*map(_or_empty, ("lang", "text", "source")))
            .mapInArrow(add_copies, "lang string, text string, source string, rows long")
            .withColumn("hash", F.xxhash64("lang", "text")).repartition("hash")
            .sortWithinPartitions("hash", "lang", "text").drop("hash"))


def _slice_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    """``COUNTS`` of one slice of ``distinct_texts``."""
    lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    text = part.column("text")
    lang_code = lang.indices.to_numpy().astype(np.int64)
    new = np.append(True, pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False) | (np.diff(lang_code) != 0))
    words = split_pieces(pc.ascii_lower(text.filter(pa.array(new))), BREAKS)
    size = max(1, len(words.vocabulary))
    found, times = np.unique(words.rows * size + words.codes, return_counts=True)  # sorted by text
    # Repeat each text's terms for all sources that have the text.
    of_text = np.searchsorted(found // size, np.arange(new.sum() + 1))
    row_text = np.cumsum(new) - 1
    terms = np.diff(of_text)[row_text]
    at = np.arange(terms.sum()) - np.repeat(np.cumsum(terms) - terms - of_text[row_text], terms)
    group = lang_code * len(source.dictionary) + source.indices.to_numpy()
    key = np.repeat(group, terms) * size + found[at] % size
    order = np.argsort(key, kind="stable")
    key, rows = key[order], np.repeat(part.column("rows").to_numpy(), terms)[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    docs, n = (np.add.reduceat(v, first) if len(key) else v for v in (rows, rows * times[at][order]))
    group, term = key[first] // size, key[first] % size
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(group // len(source.dictionary))),
         source.dictionary.take(pa.array(group % len(source.dictionary))),
         words.vocabulary.cast(pa.string()).take(pa.array(term)), pa.array(docs), pa.array(n)],
        ["lang", "source", "term", "docs", "n"])


def term_counts(documents: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n``: occurrences per source of the terms in at least ``fewest`` documents of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_slice_counts, text_slices(batches, size=SLICE_BYTES))

    # Slices are added up already; a second round before the shuffle would cost more than it saves.
    counts = (distinct_texts(documents).mapInArrow(count, COUNTS).repartition("term", "lang")
              .groupBy("term", "lang", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
    return (counts.withColumn("in_lang", F.sum("docs").over(Window.partitionBy("term", "lang")))
            .where(F.col("in_lang") >= fewest).select("lang", "source", "term", "n"))


def _probability(n: Column | int) -> Column:
    """Parts in a billion, plus one, that a group of ``total`` occurrences gives to a term that it has ``n`` times."""
    count = (F.lit(n) + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", count, (F.col("total") + 2 * F.col("terms")).cast("decimal(20,0)"))


def _difference(p: str, q: str) -> Column:
    """Squared difference of two probabilities over their sum, rounded down."""
    apart = F.col(p) - F.col(q)
    return F.call_function("div", apart * apart, F.col(p) + F.col(q))


def source_divergence(spark: SparkSession, documents: DataFrame, fewest: int = FEWEST_DOCUMENTS,
                      top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets the sources of each language apart.

    Rows of part ``pair`` rank all other sources of the language by their difference from ``source``; rows of part
    ``term`` the ``top`` terms that the source uses more than its language as a whole. Null texts, languages and
    sources count as empty ones. Repeated rows count as often as they occur. A language without any frequent term
    has no ``term`` rows and differences of 0.
    """
    folder = fresh_dir(spark, "term-counts")
    term_counts(documents, fewest).write.parquet(folder)
    counts = spark.read.schema("lang string, source string, term string, n long").parquet(folder)

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("total"))
    groups = (documents.select(_or_empty("lang"), _or_empty("source")).distinct()
              .join(langs.select("lang", "terms"), "lang", "left")
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .na.fill(0, ["terms", "total"])
              .withColumn("absent", F.when(F.col("terms") > 0, _probability(0))))
    known = (counts.join(groups, ["lang", "source"])
             .select("lang", "source", "term", "n", "absent", _probability(F.col("n")).alias("p")))

    lang_terms = whole.join(langs, "lang").select("lang", "term", _probability(F.col("n")).alias("q"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = (known.join(lang_terms, ["term", "lang"]).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _difference("p", "q").alias("value"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))

    # Start as if neither source had any term, correct for the terms of each, then for those that both have.
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = groups.join(other, "lang").where("source <> item")
    neither = pairs.select("lang", "source", "item",
                           (F.col("terms") * _difference("absent", "item_absent")).alias("value"))
    one = (known.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("times"))
           .join(other, "lang").where("source <> item")
           .select("lang", "source", "item", (F.col("times") * (
               _difference("p", "item_absent") - _difference("absent", "item_absent"))).alias("value")))
    theirs = known.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("item_absent"),
                          F.col("p").alias("item_p"))
    both = (known.join(theirs, ["term", "lang"]).where("source < item")
            .select("lang", "source", "item", (
                _difference("p", "item_p") - _difference("p", "item_absent") - _difference("absent", "item_p")
                + _difference("absent", "item_absent")).alias("value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    mutual = one.unionByName(both)
    swapped = mutual.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    differences = (neither.unionByName(mutual).unionByName(swapped).groupBy("lang", "source", "item")
                   .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
                   .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
                   .withColumn("rank", F.row_number().over(best)))
    return differences.unionByName(terms)


#: The same report in DuckDB's SQL, term by term and without any shortcut.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
full_counts AS (
    SELECT lang, source, term, coalesce(n, 0) AS n, v, sum(coalesce(n, 0)) OVER (PARTITION BY lang, source) AS total
    FROM groups JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // (total + 2 * v)::HUGEINT AS p FROM full_counts),
lang_counts AS (SELECT lang, term, sum(n) AS n FROM counts GROUP BY lang, term),
q AS (SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v)::HUGEINT AS q
      FROM lang_counts JOIN sizes USING (lang)),
report AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           (SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) FROM p x JOIN p y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM report)
WHERE part = 'pair' OR rank <= 10
"""
