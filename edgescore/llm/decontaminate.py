"""Finding benchmark passages inside training documents by winnowing.

Both sides keep the smallest hash of every ``GUARANTEE - GRAM + 1`` consecutive
word n-grams.  Any passage of ``GUARANTEE`` words that both share then has at
least one kept hash in common, so a join of the kept hashes finds it.  Each hit knows
its place, and the few words around it on both sides show how far the match
extends.  Items shorter than that are matched whole, by the hash of all their
words.

Everything is built-in column functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.plans.workspace import run_folder, write_table
from edgescore.sources.tables import read_table

GUARANTEE = 10
GRAM = 5
#: Words of a window that may stand before or after a fingerprint in it.
REACH = GUARANTEE - GRAM
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A fingerprint is one number: the upper bits of a hash, then the place of its first word.  Words are
#: compared after the join, so a shorter hash only means more to compare.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1
#: Fingerprints and keys of texts sent to every task at once, 8 to 16 bytes each; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) words of a text; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, NO_WORD), "")


def gram_prints(words: Column, size: int) -> Column:
    """Fingerprint of every run of ``size`` words, in order; none for shorter texts."""
    # Single elements are read in place; slice() would copy the whole text for every run.
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]).bitwiseAND(F.lit(~PLACES)) + i)
    ).otherwise(F.array().cast("array<long>"))


def winnowed(prints: Column, window: int) -> Column:
    """The smallest of each ``window`` consecutive fingerprints, each place once."""
    return F.when(F.size(prints) >= window, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(prints) - window),
        lambda i: F.least(*[F.get(prints, i + k) for k in range(window)])))
    ).otherwise(F.array().cast("array<long>"))


def hash_of(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit(~PLACES))


def place_of(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit(PLACES)).cast("int")


def context(words: Column, place: Column) -> Column:
    """Words around the fingerprint at ``place``, from ``REACH`` before it; null where the text has none."""
    return F.array(*[F.when(place + k >= 0, F.get(words, place + k)) for k in range(-REACH, GUARANTEE)])


def benchmark_fingerprints(benchmark: DataFrame, *, id_column: str = "item_id",
                           text_column: str = "text") -> DataFrame:
    """``hash, size, item, around`` for every fingerprint of the benchmark.

    ``around`` is the fingerprint's ``context``, which holds every window of
    ``GUARANTEE`` words that contains it.  ``size`` is the number of words of an
    item that is matched whole, else null.
    """
    items = (benchmark.select(F.col(id_column).cast("string").alias("item"),
                              words_of(F.col(text_column)).alias("words"))
             .filter(F.size("words") > 0).distinct())
    words = F.col("words")
    short = items.filter(F.size("words") < GUARANTEE).select(
        hash_of(F.xxhash64("words")).alias("hash"), F.size("words").alias("size"), "item",
        context(words, F.lit(0)).alias("around"))
    chosen = once(gram_prints(words, GRAM), lambda prints: winnowed(prints, REACH + 1))
    long = (items.filter(F.size("words") >= GUARANTEE)
            .select("item", F.explode_outer(F.transform(chosen, lambda p: F.struct(
                hash_of(p).alias("hash"), context(words, place_of(p)).alias("around")))).alias("p"))
            .select("p.hash", F.lit(None).cast("int").alias("size"), "item", "p.around"))
    return short.union(long).distinct()


def _sized(table: DataFrame) -> DataFrame:
    """The table, marked to be sent to every task if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _shared_windows() -> Column:
    """Start and end of each window around a hit whose words are the same in the text and the item."""
    need = F.coalesce("size", F.lit(GUARANTEE))
    equal = F.zip_with("context", "around", lambda here, there: F.coalesce(here == there, F.lit(False)))
    starts = once(equal, lambda same: F.filter(F.sequence(F.lit(0), F.size(same) - need), lambda s: ~F.exists(
        F.slice(same, s + 1, need), lambda one: ~one)))
    first = F.col("place") - REACH
    return F.transform(starts, lambda s: F.struct((first + s).alias("start"), (first + s + need).alias("end")))


def _covered(spans: Column) -> Column:
    """Number of words inside at least one span."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("words"),
        F.greatest(done["end"], s["end"]).alias("end")), lambda done: done["words"])


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """``<id>, n_words, n_hit, items`` for every row of ``docs``.

    A word is hit if it lies in ``GUARANTEE`` consecutive words that an item
    also has, or in a whole item that is shorter.  ``items`` lists the ids of
    those items, sorted as text; items without an id mark words but are not
    listed.  Null and wordless texts have no words and no hits; an empty
    benchmark hits nothing.  Repeated rows come out as often as they went in.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    prints = write_table(benchmark_fingerprints(benchmark, id_column=item_column, text_column=item_text_column),
                         f"{folder}/benchmark")
    sizes = [row["size"] for row in prints.filter("size IS NOT NULL").select("size").distinct().collect()]
    text = F.col(text_column)

    # The first number of a text's list is its count of words, so the text is cut into words only once.
    numbers = once(words_of(text), lambda words: F.concat(
        F.array(F.size(words).cast("long")),
        once(gram_prints(words, GRAM), lambda prints: winnowed(prints, REACH + 1)), *[gram_prints(words, n) for n in sizes]))
    known = prints.select(F.col("hash").alias("known")).distinct()
    listed = (docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"),
                          # A plain posexplode() would get a filter that works the list out once more.
                          F.posexplode_outer(numbers).alias("at", "number"))
              .withColumn("hash", hash_of(F.col("number"))))
    found = write_table(listed.join(_sized(known), F.col("hash") == F.col("known"), "left")
                        .filter("at = 0 OR known IS NOT NULL").drop("known"), f"{folder}/found")

    hits = found.filter("at > 0").select("text_key", "hash", place_of(F.col("number")).alias("place")).distinct()
    places = write_table(hits.groupBy("text_key").agg(F.collect_set("place").alias("places")), f"{folder}/places")
    hit_texts = (docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
                 .join(_sized(places.select("text_key")), "text_key", "left_semi")
                 .groupBy("text_key").agg(F.first("text").alias("text")).join(places, "text_key"))
    around = once(words_of(F.col("text")), lambda words: F.transform("places", lambda place: F.struct(
        place.alias("place"), context(words, place).alias("context"))))
    contexts = hit_texts.select("text_key", F.explode_outer(around).alias("c")).select("text_key", "c.place", "c.context")
    spans = (hits.join(contexts, ["text_key", "place"]).join(prints, "hash")
             .select("text_key", "item", _shared_windows().alias("spans")).filter(F.size("spans") > 0)
             .groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                      F.array_sort(F.collect_set("item")).alias("items"))
             .select("text_key", _covered(F.col("spans")).alias("n_hit"), "items"))
    return (found.filter("at = 0").join(spans, "text_key", "left")
            .select(F.col("id").alias(id_column), F.col("number").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; rows without an id all stay."""
    hit = contamination(docs, benchmark, id_column=id_column).filter("n_hit > 0").select(id_column).distinct()
    return docs.join(hit, id_column, "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of all documents of the folder with its benchmark, with a digest of the items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
