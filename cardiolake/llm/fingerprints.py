"""I-Match fingerprints: hashes of a text's terms in random subsets of a lexicon.

The lexicon holds the terms within a band of inverse document frequency:
neither the words of nearly every text nor the rare ones, where typing errors
are. A text keeps its distinct terms in the lexicon, sorted, and each random
subset of the lexicon gives a hash of those that fall into it. Texts that share
most terms agree in many subsets. Subsets come in levels, each a quarter as
dense as the one before, so that both short and long texts have subsets which
hold only a term or two of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm.common import store

#: Subsets on each level, a power of two, and the levels.
SUBSETS, LEVELS = 16, 4
#: A likeness is read from the sparsest level where at least so many subsets hold terms.
ENOUGH = 6
_EMPTY = "...."
_MARK = 0  # stands in every text and lexicon, so that texts without a term of the lexicon stay


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")), "")


def learn_lexicon(docs: DataFrame, text: str = "text", rarest: float = 0.002, commonest: float = 0.25) -> DataFrame:
    """Hashes (`term`) of all terms that at least `rarest` and at most `commonest` of the rows hold, but in 2 at least.

    As every row holds few terms, at most (mean terms of a row) / `rarest`
    terms can be that frequent: the lexicon stays small for any number of rows.
    """
    rows = docs.count()
    counted = (docs.select(F.explode(terms(F.col(text))).alias("term"))
               .groupBy(F.xxhash64("term").alias("term")).count())
    band = counted.where(F.col("count").between(max(2.0, rarest * rows), max(2.0, commonest * rows)))
    return store(band.select("term"), "lexicon")


def _codes(kept: Column, every: Column) -> Column:
    """The code of each subset on each level, sparse levels last; `every` stands in for a text outside the lexicon."""
    def code(own: Column) -> Column:
        return F.when(F.size(own) == 0, _EMPTY).otherwise(F.lower(F.substring(F.lpad(F.hex(F.xxhash64(own)), 16, "0"), 5, 4)))

    def subsets(own: Column) -> Column:
        def held_by(i: Column) -> Column:
            return code(F.filter(own, lambda t: F.shiftright(t, 20).bitwiseAND(F.lit(SUBSETS - 1)) == i))

        return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), held_by)

    def thinned(level: int) -> Column:
        return F.filter(kept, lambda t: F.shiftright(t, 30).bitwiseAND(F.lit(4 ** level - 1)) == 0) if level else kept

    levels = [subsets(thinned(level)) for level in range(LEVELS)]
    outside = F.concat(F.array(code(F.array(every))), F.array_repeat(F.lit(_EMPTY), SUBSETS * LEVELS - 1))
    nothing = F.array_repeat(F.lit(_EMPTY), SUBSETS * LEVELS)
    return F.when(F.size(kept) > 0, F.concat(*levels)).when(every.isNotNull(), outside).otherwise(nothing)


def fingerprint_texts(rows: DataFrame, texts: list[str], lexicon: DataFrame, by: list[str]) -> DataFrame:
    """Replace text columns by their fingerprints, arrays of codes.

    `by` has to identify a row. Where the rows are already partitioned by some
    of these columns nothing is shuffled, as each text's terms stay in its task.
    """
    held = F.array(*[F.struct(F.lit(i).alias("text"), terms(F.col(t)).alias("terms")) for i, t in enumerate(texts)])
    others = [c for c in rows.columns if c not in {*texts, *by}]
    each = rows.select(*by, F.struct(*others, F.lit(0).alias("__")).alias("__others"), F.explode(held).alias("h"))
    every = F.when(F.size("h.terms") > 0, F.xxhash64(F.sort_array("h.terms")))
    hashed = F.array_append(F.transform("h.terms", lambda t: F.xxhash64(t)), F.lit(_MARK).cast("long"))
    # computed before the explosion, once for a text and not for each of its terms
    exploded = (each.select(*by, "__others", "h.text", every.alias("every"), hashed.alias("hashed"))
                .withColumn("term", F.explode("hashed")).drop("hashed"))
    mark = rows.sparkSession.range(_MARK, _MARK + 1).toDF("term")
    found = exploded.join(F.broadcast(lexicon.where(F.col("term") != _MARK).union(mark)), "term")
    kept = found.groupBy(*by, "text").agg(F.first("__others").alias("__others"), F.first("every").alias("every"),
                                          F.sort_array(F.collect_set("term")).alias("kept"))
    coded = kept.select(*by, "__others", "text", "every", F.array_remove("kept", _MARK).alias("kept")).select(
        *by, "__others", "text", _codes(F.col("kept"), F.col("every")).alias("codes"))
    return (coded.groupBy(*by).agg(F.first("__others").alias("__others"), *[
        F.max(F.when(F.col("text") == i, F.col("codes"))).alias(t) for i, t in enumerate(texts)])
        .select(*by, *[F.col("__others").getField(c).alias(c) for c in others], *texts))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal codes among the subsets that hold terms of either text: 0 to 1, and 1 for equal fingerprints."""
    out = F.lit(None).cast("double")
    for level in range(LEVELS):
        x, y = (F.slice(c, level * SUBSETS + 1, SUBSETS) for c in (a, b))
        pairs = F.zip_with(x, y, lambda p, q: F.when((p != _EMPTY) | (q != _EMPTY), p == q))
        used, same = F.size(F.filter(pairs, lambda e: e.isNotNull())), F.size(F.filter(pairs, lambda e: e))
        out = F.when(used >= (ENOUGH if level else 1), same / used).otherwise(out)
    return F.when(a == b, 1.0).otherwise(F.coalesce(out, F.lit(0.0)))


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal rows by falling key into runs that each also hold the first row of the next run.

    Adds `__run`, `__guest` (true for that extra row), `__key` and `__tie`: in
    their order every row is followed by its successor, and the last row of all
    by the first, without a sort in one task.
    """
    keyed = docs.withColumns({"__key": F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))),
                              "__tie": F.xxhash64(text)})
    runs = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = keyed.agg(F.percentile_approx("__key", [i / runs for i in range(1, runs)], 20 * runs).alias("ends"),
                     F.max("__key").alias("last")).first()
    highest = sorted({*(ends["ends"] or []), ends["last"]} - {None})  # the highest key of every run
    if not highest:
        return keyed.withColumns({"__run": F.lit(0), "__guest": F.lit(False)})
    run = F.size(F.filter(F.lit(highest), lambda end: end < F.col("__key")))
    own = F.struct(run.alias("run"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(run + 1, F.lit(len(highest))).alias("run"), F.lit(True).alias("guest"))
    copies = F.when(F.array_contains(F.lit(highest), F.col("__key")), F.array(own, guest)).otherwise(F.array(own))
    return (keyed.withColumn("__copy", F.explode(copies))
            .withColumns({"__run": F.col("__copy.run"), "__guest": F.col("__copy.guest")}).drop("__copy"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, and an edited copy whose last third is the beginning of the next text.

    The next text is that of the row with the next lower key; the last row is
    followed by the first. Returns the key, `n_chars` (code points),
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, and the likeness of
    the fingerprint to the edited text's (`near_edited`) and to the next row's
    (`near_next`). A null text is empty; texts without terms share one
    fingerprint. Rows with equal keys follow each other in a fixed order. An
    empty table gives an empty result.
    """
    lexicon = learn_lexicon(docs, text)
    dealt = with_next(docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text)), key, text)
    order = Window.partitionBy("__run").orderBy("__guest", F.desc("__key"), "__tie")
    third = F.floor(F.char_length(text) / 3).cast("int")
    following = F.coalesce(F.lead(text).over(order), F.lit(""))
    edited = F.concat(F.substring(F.col(text), F.lit(1), F.char_length(text) - third),
                      F.substring(F.col("__next"), F.lit(1), third))
    rows = (dealt.withColumns({"__next": following, "__row": F.row_number().over(order)})
            .withColumn("edited_fingerprint", edited)
            .select(key, "__run", "__row", "__guest", F.char_length(text).cast("long").alias("n_chars"),
                    F.sha2("edited_fingerprint", 256).alias("edited_sha256"), F.col(text).alias("fingerprint"),
                    "edited_fingerprint"))
    coded = fingerprint_texts(rows, ["fingerprint", "edited_fingerprint"], lexicon, ["__run", "__row"])
    next_codes = F.lead("fingerprint").over(Window.partitionBy("__run").orderBy("__row"))
    return (coded.withColumn("__next", next_codes).where("not __guest")
            .select(key, "n_chars", "edited_sha256", F.concat_ws("", "fingerprint").alias("fingerprint"),
                    F.concat_ws("", "edited_fingerprint").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("__next")).alias("near_next")))
