"""Documents that contain passages of benchmark items.

A window is a run of consecutive words of an item. Finding windows in documents is a
join of sets: a document holds a window only if it holds all the window's shingles
(runs of three words), so it is enough to look for one of them, and the rarest over all
documents gives the fewest candidates. A candidate counts if the window fits between the
document's ends at that place and all its words are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.scratch import checkpointed, written
from shopstream.sources.landed import table_path

#: Words of a shingle; a shorter item is one shingle.
SHINGLE = 3

#: Most 64-bit words of the bit table that tells which shingles are looked for: 2 MB.
#: When more shingles than that are looked for, more rows reach the exact join.
MOST_BIT_WORDS = 1 << 18

_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: ASCII letters, in lower case, digits and all non-ASCII characters; null without text."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(lowered, _WORD_BREAK), "")


def find_contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Each row of `documents` (doc_id, text) with the items whose windows occur in it.

    items: item_id, text. A window is `window` consecutive words of an item, or all words
    of a shorter one. Returns doc_id, n_words, n_hit (words inside any occurrence of a
    window) and item_ids (as strings, in ascending order), one row for each row given.

    A null or empty text has no words, so such documents have no hits and such items no
    windows. Items that share an item_id count as one; an item without an item_id counts
    for n_hit but is not listed. Repeated documents are answered alike. Other columns are
    not looked at.
    """
    windows = _windows(items, window)
    shingles = windows.select("words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {SHINGLE}, 0))")).alias("offset"))
    shingles = checkpointed(shingles.select("words", "offset", _shingle("words", F.col("offset")).alias("shingle")))
    places = _places(documents, shingles, window)

    counts = places.where("at >= 0").groupBy("shingle").count()
    rarest = F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    prefixes = checkpointed(shingles.join(counts, "shingle").groupBy("words").agg(rarest).select("words", "rarest.shingle", "rarest.offset"))
    hits = checkpointed(_occurrences(places.where("at >= 0"), prefixes, window).join(windows, "words").select("document", "start", "length", "holders").distinct())

    found = _covered(hits).join(_item_lists(hits, windows, items, window), "document")
    return places.where("at = -1").join(found, "document", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
    )


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words) of each distinct window of each item."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.explode(F.expr(f"sequence(0, greatest(size(all) - {window}, 0))")).alias("at")
    return rows.select("item_id", "all", starts).select("item_id", F.expr(f"slice(all, at + 1, {window})").alias("words")).distinct()


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows, and in `holders` a digest that is the same for windows of the same items."""
    digests = [F.expr(f"bit_xor(xxhash64(item_id, {k}))").alias(f"d{k}") for k in (1, 2)]
    held = _item_windows(items, window).groupBy("words").agg(F.count("*").alias("n"), *digests)
    return checkpointed(held.select("words", F.struct("n", "d1", "d2").alias("holders")))


def _shingle(words: str, at: Column, length: int = SHINGLE) -> Column:
    """Hash of the `length` words from a place on; of those that are left, near the end."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _listed(shingles: DataFrame) -> Column:
    """Whether the column `shingle` may be one of `shingles`: false for nearly all others.

    The shingles set bits of a table of fixed size, which is sent out as one array of at
    most MOST_BIT_WORDS entries, whatever their number.
    """
    size = min(1 << max(4, (shingles.count() // 4).bit_length()), MOST_BIT_WORDS)
    place = F.pmod("shingle", F.lit(64 * size))
    rows = shingles.select(F.shiftright(place, 6).alias("id"), (place % 64).cast("int").alias("bit"))
    bits = rows.groupBy("id").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    dense = shingles.sparkSession.range(size).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    table = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda entry: entry["bits"])).scalar()
    return F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1


def _places(documents: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """One row for each document, at -1, and one for each place where a wanted shingle may stand.

    wanted: words, shingle. Returns doc_id, document (what tells documents apart: their id
    and text), n_words, at, shingle, and the words from `window` - 1 before the place to
    `window` - 1 after it, in `around`. The texts are read and split only here; few
    other places get through.
    """
    listed = _listed(wanted.select("shingle").distinct())
    shortest = wanted.agg(F.min(F.size("words"))).first()[0] or SHINGLE
    words = documents.select("doc_id", "text", F.coalesce(words_of(F.col("text")), F.expr("cast(array() as array<string>)")).alias("words"))
    places = words.select("doc_id", "text", "words", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    # all shingles have three words, unless there are items that short
    hashed = [_shingle("words", F.col("at"), length) for length in range(min(shortest, SHINGLE), SHINGLE + 1)]
    each = F.when(F.col("at") == -1, F.array(F.lit(0).cast("long"))).otherwise(F.array(*hashed))
    places = places.withColumn("shingle", hashed[0] if len(hashed) == 1 else F.explode(each))
    places = places.where((F.col("at") == -1) | listed)
    document = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.col("doc_id").isNull().alias("no_id"), F.xxhash64("text").alias("text"))
    around = F.when(F.col("at") >= 0, F.expr(f"slice(words, greatest(at - {window - 1}, 0) + 1, least(at, {window - 1}) + {window})"))
    return written(places.select("doc_id", document.alias("document"), F.size("words").alias("n_words"), "at", "shingle", around.alias("around")), "places")


def _occurrences(places: DataFrame, prefixes: DataFrame, most: int) -> DataFrame:
    """Places where all words of a window stand: document, start, length, words.

    prefixes: the shingle by which each window is looked for, and its offset there.
    most: words of the longest window.
    """
    start, length = F.col("at") - F.col("offset"), F.size("words")
    candidates = places.where(_listed(prefixes.select("shingle").distinct())).join(prefixes, "shingle").where((start >= 0) & (start + length <= F.col("n_words")))
    inside = F.slice("around", F.least("at", F.lit(most - 1)) - F.col("offset") + 1, length)
    return candidates.where(inside == F.col("words")).select("document", start.alias("start"), length.alias("length"), "words")


def _covered(hits: DataFrame) -> DataFrame:
    """Number of words of each document that lie inside any occurrence."""
    spans = hits.select("document", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    so_far = F.expr("max(end) over (partition by document order by start, end rows between unbounded preceding and 1 preceding)")
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("so_far", F.lit(0))))
    return spans.withColumn("so_far", so_far).groupBy("document").agg(F.sum(new).alias("n_hit"))


def _item_lists(hits: DataFrame, windows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(document, item_ids): each combination of windows' holders is turned into items once."""
    combined = hits.groupBy("document").agg(F.array_sort(F.collect_set("holders")).alias("combination"))
    one_window = windows.groupBy("holders").agg(F.min("words").alias("words"))
    holders = one_window.join(_item_windows(items, window), "words").select("holders", "item_id")
    lists = combined.select("combination").distinct().select("combination", F.explode("combination").alias("holders"))
    lists = lists.join(holders, "holders").groupBy("combination").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return combined.join(lists, "combination").select("document", "item_ids")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words repeat ten consecutive words of a benchmark
    item (or all of a shorter item), from how many items, and a digest of their ids."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(folder, "benchmark")).select("item_id", "text")
    return find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
