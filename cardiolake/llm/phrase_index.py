"""Benchmark passages in training data, found with a positional inverted index.

The index holds, for every document, where each word of the test set occurs:
one posting for an occurrence, sorted by word within each file. A test passage
is looked up by its rarest words: their lists, shifted by the words' places in
the passage, are intersected first, and only the few places left are compared
with the lists of all its words. All of it is plain DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import broadcast_if_small, store

#: Everything below U+0080 but digits and small letters parts words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The posting of a document's end has this number instead of a word's; its place tells the document's length.
END = 0
#: Lists of so many of a window's rarest words are intersected before the others are read.
RAREST = 2


def word_list(text: Column) -> Column:
    """The words of a text in lower case (A to Z only), between an empty string at each end.

    So the first word has place 1, and the last place is that of the end.
    """
    plain = F.octet_length(text) == F.char_length(text)  # then `lower` changes nothing but A to Z, and faster
    return F.split(F.concat(F.lit(" "), F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL)),
                            F.lit(" ")), _BETWEEN)


def item_words(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """A row for each word of the test items: `entry` (a number for each row of `items`), `item`, `offset`
    (from 1), `words` (the item's number of words), `word` and `term`, the number of the word."""
    split = store(items.select(F.monotonically_increasing_id().alias("entry"), F.col(item).cast("string").alias("item"),
                               word_list(F.col(text)).alias("all"))
                  .select("entry", "item", (F.size("all") - 2).alias("words"), F.posexplode("all").alias("offset", "word"))
                  .where("word != ''"), "test-words")
    terms = split.select("word").distinct().select("word", (F.monotonically_increasing_id() + 1).alias("term"))
    return split.join(store(terms, "terms"), "word")


def build_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of the given terms (`word`, `term`): `doc`, `term` and `place`.

    `doc` numbers the rows of `docs`, so rows with one key, or none, stay apart.
    Every row also has a posting `END`, after its last word, which alone holds its `key`.
    """
    ends = terms.sparkSession.createDataFrame([("", END)], "word string, term bigint")
    known = broadcast_if_small(terms.select("word", "term").unionByName(ends))
    words = (docs.select(F.monotonically_increasing_id().alias("doc"), F.col(key).alias("key"),
                         word_list(F.coalesce(text, F.lit(""))).alias("all"))
             .select("doc", "key", F.posexplode("all").alias("place", "word")).where("place > 0"))
    postings = words.join(known, "word").select("doc", "term", "place", F.when(F.col("term") == END, F.col("key")).alias("key"))
    return store(postings.sortWithinPartitions("term", "doc", "place"), "postings")


def count_postings(index: DataFrame, tests: DataFrame) -> DataFrame:
    """Add to the words of test items how many postings each has in the index."""
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    return tests.join(counts, "term", "left").fillna(0, "postings")


def _windows(tests: DataFrame, length: int) -> DataFrame:
    """Every run of `length` words of an item, or the whole of a shorter one: a row for each of its words."""
    first = F.greatest(F.lit(1), F.col("offset") - length + 1)
    last = F.least(F.col("offset"), F.greatest(F.lit(1), F.col("words") - length + 1))
    return tests.select("*", F.explode(F.sequence(first, last)).alias("start"))


def _candidates(index: DataFrame, tests: DataFrame, length: int) -> DataFrame:
    """Where the rarest words of a window stand as they do in the item: `doc`, `entry` and `shift`.

    `shift` is the place of a word in the document less that in the item.
    """
    window = Window.partitionBy("entry", "start")
    rarest = (_windows(tests, length)
              .withColumns({"rank": F.row_number().over(window.orderBy("postings", "offset")), "least": F.min("postings").over(window)})
              .where((F.col("rank") <= RAREST) & (F.col("least") > 0)))
    chosen = (rarest.groupBy("entry", "start").agg(F.sort_array(F.collect_list(F.struct("offset", "term"))).alias("anchors"))
              .select("entry", "anchors").distinct()  # neighbouring windows often share their rarest words
              .select("entry", F.xxhash64("anchors").alias("set"), F.size("anchors").alias("wanted"), F.inline("anchors")))
    met = index.join(broadcast_if_small(store(chosen, "rare-words")), "term")
    return (met.groupBy("doc", "entry", "set", "wanted", (F.col("place") - F.col("offset")).alias("shift"))
            .agg(F.count("*").alias("lists")).where("lists = wanted").select("doc", "entry", "shift").distinct())


def phrase_matches(index: DataFrame, tests: DataFrame, length: int = 10) -> DataFrame:
    """Every document word inside an occurrence of a window: `doc`, `place`, `entry`, `item`, `offset`.

    A window is a run of `length` words of a test item, or a whole shorter item.
    `tests` comes from `item_words` and `count_postings`.
    """
    found = store(_candidates(index, tests, length), "candidates")
    wanted = (found.join(tests, "entry")
              .select("doc", "term", (F.col("shift") + F.col("offset")).alias("place"), "entry", "item", "shift", "offset", "words"))
    near = index.join(broadcast_if_small(found.select("doc").distinct()), "doc", "left_semi")
    same = near.select("doc", "term", "place").join(wanted, ["doc", "term", "place"])
    line = Window.partitionBy("doc", "entry", "shift")
    runs = same.withColumn("run", F.col("offset") - F.row_number().over(line.orderBy("offset")))
    whole = F.count("*").over(Window.partitionBy("doc", "entry", "shift", "run"))
    return (runs.withColumn("together", whole).where(F.col("together") >= F.least(F.lit(length), F.col("words")))
            .select("doc", "place", "entry", "item", "offset"))


def proximity_matches(index: DataFrame, tests: DataFrame, rarest: int = 4, within: int = 20) -> DataFrame:
    """Documents that have an item's `rarest` different words within a run of `within` words, in any order.

    Finds passages that were reworded or shuffled. Items with fewer different
    words need all of them. Returns `doc`, `entry`, `item` and `place`, where
    the last word of such a run stands.
    """
    item = Window.partitionBy("entry")
    rare = (tests.select("entry", "item", "term", "postings").distinct()
            .withColumns({"rank": F.row_number().over(item.orderBy("postings", "term")),
                          "wanted": F.least(F.lit(rarest), F.count("*").over(item))}).where(F.col("rank") <= rarest))
    met = index.join(broadcast_if_small(store(rare.select("entry", "item", "term", "wanted"), "rare-words")), "term")
    run = Window.partitionBy("doc", "entry").orderBy("place").rangeBetween(1 - within, 0)
    return (met.withColumn("met", F.size(F.collect_set("term").over(run))).where("met = wanted")
            .select("doc", "entry", "item", "place"))


def find_benchmark(docs: DataFrame, items: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of every document is benchmark text.

    Returns a row for each row of `docs`: `key`, `n_words`, `n_hit` (words
    inside an occurrence of a window, see `phrase_matches`), `items` (sorted ids,
    as text, of the items that such windows are from) and `near_items` (those
    whose rarest words stand close together, see `proximity_matches`).

    A null or empty text has no words and no hits; so has an item, which is never
    found. Items without an id count as hits but are in no list. Repeated
    documents and keys get a row each. Other columns have no influence.
    """
    words = store(item_words(items, item, item_text), "tests")
    index = build_index(docs, words.select("word", "term").distinct(), key, text)
    tests = store(count_postings(index, words), "tests")
    matches = store(phrase_matches(index, tests, length), "matches")
    hits = matches.groupBy("doc").agg(F.count_distinct("place").alias("n_hit"))

    def items_of(found: DataFrame, name: str) -> DataFrame:
        return (found.select("doc", "item").distinct().groupBy("doc")
                .agg(F.sort_array(F.collect_list("item")).alias(name)))

    none = F.array().cast("array<string>")
    ends = index.where(F.col("term") == END).select("doc", F.col("key").alias(key), (F.col("place") - 1).cast("long").alias("n_words"))
    return (ends.join(hits, "doc", "left").join(items_of(matches, "items"), "doc", "left")
            .join(items_of(proximity_matches(index, tests), "near_items"), "doc", "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
