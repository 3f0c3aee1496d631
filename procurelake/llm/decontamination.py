"""Finding benchmark passages in a corpus with a positional inverted index.

The index holds postings of the corpus: a term, its document, its position, and the
words around it. It is stored for the rarest term of every benchmark window alone, as
a document without that term cannot contain the window. A lookup starts from the
postings of the rarest term, shifts them by the term's offset in the window, and
intersects them with the places of the other terms. That gives exact phrases and,
with ``slack``, windows whose words lie close to their places in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.llm.expressions import bit_positions, has_bit, lower_ascii, words
from procurelake.sources.staging import Stages

#: ASCII characters other than digits and letters; accented letters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

TERM_BITS = 1 << 20
#: Windows up to this many bytes are sent to every task; more are joined by shuffle.
BROADCAST_BYTES = 32 << 20


def index_words(text: Column) -> Column:
    """Words of letters and digits, A-Z lower-cased."""
    return words(lower_ascii(text), SEPARATORS)


def _position(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BITS))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, terms``: every run of ``width`` words; a shorter item is one run."""
    items = benchmark.select("item_id", index_words(F.col("text")).alias("_w")).where(F.size("_w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - width + 1, F.lit(1)))
    items = items.select("item_id", "_w", F.explode(starts).alias("_s"))
    return items.select("item_id", F.slice("_w", F.col("_s"), F.lit(width)).alias("terms")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, stages: Stages, width: int = 10, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Documents and where benchmark windows occur in them.

    Returns ``rows`` (``row, doc_id, n_words``; one for each row of ``docs``) and
    ``matches`` (``row, item_id, start, length, exact``; positions count words from
    0). With ``slack`` above 0, matches that are not exact hold all words of a window, in
    any order, at most so many words before or after its place. NULL texts have no words.
    """
    windows = stages.store(benchmark_windows(benchmark, width))
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()

    def among(terms: DataFrame):
        bits = bit_positions(terms.select(_position(F.col("term")).alias("p")), TERM_BITS)
        return lambda term: has_bit(bits, _position(term))

    texts = docs.select("doc_id", index_words(F.col("text")).alias("_w"))
    seen = texts.select(F.explode(F.filter("_w", among(vocabulary))).alias("term")).groupBy("term").count()
    terms = windows.select("item_id", "terms", F.posexplode("terms").alias("offset", "term"))
    ranked = terms.join(seen, "term").withColumn(
        "rank", F.row_number().over(Window.partitionBy("item_id", "terms").orderBy("count", "offset"))
    )
    # A term that occurs nowhere rules its windows out.
    found = F.count("*").over(Window.partitionBy("item_id", "terms")) == F.size("terms")
    rarest = stages.store(ranked.withColumn("all", found).where("all and rank = 1").select("term", "item_id", "terms", "offset"))

    around = width - 1 + slack
    place = lambda i: F.struct(
        F.get("_w", i).alias("term"),
        i.alias("position"),
        F.least(i, F.lit(around)).alias("before"),
        F.slice("_w", F.greatest(i - around, F.lit(0)) + 1, F.lit(2 * around + 1)).alias("near"),
    )
    wanted = among(rarest)
    positions = F.filter(F.transform("_w", lambda w, i: F.when(wanted(w), i)), lambda i: i.isNotNull())
    index = stages.store(
        texts.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("_w").cast("long").alias("n_words"), F.transform(positions, place).alias("postings")
        )
    )
    size = rarest.agg(F.coalesce(F.sum(F.octet_length(F.array_join("terms", " ")) + 100), F.lit(0))).first()[0]
    postings = index.select("row", F.inline("postings"))
    pairs = postings.join(F.broadcast(rarest) if size <= BROADCAST_BYTES else rarest, "term")
    begin, n = F.col("before") - F.col("offset"), F.size("terms")
    exact = (begin >= 0) & (F.slice("near", F.greatest(begin, F.lit(0)) + 1, n) == F.col("terms"))
    first = F.greatest(begin - slack, F.lit(0))
    last = F.least(begin + n + slack, F.size("near"))
    close = F.size(F.array_except("terms", F.slice("near", first + 1, last - first))) == 0 if slack else F.lit(False)
    start = F.col("position") - F.col("before") + F.when(F.col("exact"), begin).otherwise(first)
    length = F.when(F.col("exact"), n).otherwise(last - first)
    matches = pairs.withColumn("exact", exact).where(F.col("exact") | close)
    matches = stages.store(matches.select("row", "item_id", start.alias("start"), length.alias("length"), "exact"))
    stages.drop(windows, rarest)
    return index.select("row", "doc_id", "n_words"), matches


def contamination(docs: DataFrame, benchmark: DataFrame, stages: Stages, width: int = 10, slack: int = 0) -> DataFrame:
    """Per document: ``row, doc_id, n_words, n_hit, item_ids, near_item_ids``.

    ``n_hit`` counts the words inside an exact match, and ``item_ids`` are the items with one.
    ``near_item_ids`` are the items found only with words moved or inserted, at most ``slack``
    words from their places. Both are text, sorted, without repeats. An item without an id
    counts for ``n_hit`` only. Every row of ``docs`` gives one row, also if its id is repeated
    or NULL; a NULL or empty text has no words and no matches.
    """
    rows, matches = find_passages(docs, benchmark, stages, width, slack)
    covered = matches.where("exact").select("row", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
    hits = covered.groupBy("row").agg(F.count("*").alias("n_hit"))
    items = matches.groupBy("row", F.col("item_id").cast("string").alias("item_id")).agg(F.max("exact").alias("exact"))
    listed = lambda found: F.sort_array(F.collect_list(F.when(found, F.col("item_id"))))
    items = items.groupBy("row").agg(listed(F.col("exact")).alias("item_ids"), listed(~F.col("exact")).alias("near_item_ids"))
    none = F.array().cast("array<string>")
    return rows.join(items.join(hits, "row", "left"), "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_item_ids", none).alias("near_item_ids"),
    )
