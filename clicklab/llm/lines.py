"""Repeated and nearly repeated lines, by a segment-partition edit join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.sources.scratch import Scratch

MIN_CHARS = 20
# Characters of a line for each edit by which a repeat of it may differ; see _edits.
CHARS_PER_EDIT = 20
# From this number on, lines that share a segment and may differ by one edit are paired by
# what is left of them without one character; see _crowded_pairs.
CROWD = 20
# Characters that are counted to tell lines apart before they are compared. Any will do;
# those that are frequent in the texts save most comparisons.
LETTERS = "etaoinshrdlu "
# Lines with a common key that one task compares with others; see _pairs_with_earlier.
BLOCK = 2000

# A side of a join up to this many numbers (8 bytes each) is sent to every executor.
SMALL = 2_000_000


def _if_small(df: DataFrame, numbers: Column) -> DataFrame:
    """``df``, a written table, to be broadcast if all its rows together have no more than
    ``SMALL`` numbers; the texts that it joins then stay where they are. A larger one is
    joined by a shuffle."""
    return F.broadcast(df) if (df.agg(F.sum(numbers)).first()[0] or 0) <= SMALL else df


def _edits(length: Column, per_edit: int) -> Column:
    """Edits by which a line may differ from a shorter or equally long one: one for every
    ``per_edit`` characters, and from four on with the square root of the length, as a
    changed word or number doesn't grow with its line."""
    root = F.floor(F.sqrt(length * 4 / F.lit(per_edit)))
    return F.least(F.floor(length / F.lit(per_edit)), root).cast("int")


def _filed(places: DataFrame, min_chars: int, per_edit: int) -> DataFrame:
    """(h1, key) of each line: hashes under which two lines meet if the edits allowed turn
    one into the other.

    Of k + 1 segments, k edits leave one as it is. Half of the segments are counted from
    the line's start, the others from its end, so that one of them is left whole and has
    moved by no more places than there are segments before it on its side. Each segment
    has so many characters to spare, and substrings are cut from it at the marks of a
    sparse ruler, which has two marks at every distance up to its length: whatever the
    move, two lines meet at the marks that far apart. That takes about k ** 1.5 keys a
    line. All lines with the same k have segments of one length; a line that a longer one
    with k + 1 can reach is filed under k + 1 too. The lowest bit of a key tells whether k
    is one.
    """
    def shortest(k: Column) -> Column:
        return F.greatest(F.lit(min_chars), k * per_edit, F.ceil(k * k * per_edit / 4)).cast("int")

    def spare(segments: Column) -> Column:
        return F.floor(segments * (segments - 1) / 2).cast("int")

    n, k, w, i, m, size, left, step = (F.col(c) for c in ("n", "k", "w", "i", "m", "size", "left", "step"))
    own = _edits(n, per_edit)
    before = i * size + F.shiftright(i * (i - 1), 1)
    # Plain columns, as Spark compiles no expression that has a function of array elements.
    return (places.select("h1", "line", F.char_length("line").alias("n"))
                  .select("*", F.explode(F.when(shortest(own + 1) - n <= own + 1, F.array(own, own + 1))
                                          .otherwise(F.array(own))).alias("k")).where(k > 0)
                  .withColumn("left", F.floor(k / 2 + 1).cast("int"))
                  .withColumn("size", F.floor((shortest(k) - spare(left) - spare(k + 1 - left)) / (k + 1)).cast("int"))
                  .select("*", F.explode(F.sequence(F.lit(0), k)).alias("w"))
                  .withColumn("i", F.when(w < left, w).otherwise(w - left))
                  .select("h1", "k", "w", "i", "size", F.floor(F.sqrt(i + 1)).cast("int").alias("step"),
                          F.substring("line", F.when(w < left, before).otherwise(n - before - size - i) + 1, size + i).alias("segment"))
                  .select("*", F.explode(F.sequence(F.lit(1), i + 1)).alias("m"))
                  .where((m <= step) | (m > i) | (m % step == 0))
                  .select("h1", F.shiftleft(F.xxhash64(k, w, F.substring("segment", m, size)), 1)
                                 .bitwiseOR((k == 1).cast("long")).alias("key")))


def _letters(line: Column) -> Column:
    """How often the line has each of ``LETTERS``. An edit changes two counts by one at most.
    The counts are doubles, as Spark checks each sum of integers for an overflow."""
    return F.struct(*((F.char_length(line) - F.char_length(F.replace(line, F.lit(c), F.lit("")))).cast("double").alias(f"c{k}")
                      for k, c in enumerate(LETTERS)))


def _crowded_pairs(lines: DataFrame) -> DataFrame:
    """Candidate pairs at one edit among lines of which very many share a segment.

    Every line is filed under what is left of it without one character. Lines of equal
    length that then agree at the same place are all one edit apart, so each is paired
    with the earliest of them only; what is left of a longer line is looked up among
    the whole lines. Pairs grow with the lines' characters, not with their square.
    """
    line, at = F.col("line"), F.col("at")
    left = F.concat(F.substring(line, F.lit(1), at - 1), F.substring(line, at + 1, F.char_length(line)))
    holed = (lines.select("h1", "first", "line", F.explode(F.sequence(F.lit(1), F.char_length(line))).alias("at"))
                  .select("h1", "first", F.xxhash64(left).alias("rest"), "at"))
    earliest = (holed.groupBy("at", "rest").agg(F.min(F.struct("first", "h1")).alias("e"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("at", "rest", F.col("e.h1").alias("b")))
    replaced = holed.join(earliest, ["at", "rest"]).select(F.col("h1").alias("a"), "b")
    inserted = (holed.select(F.col("h1").alias("a"), F.col("rest").alias("b")).distinct()
                     .join(lines.select(F.col("h1").alias("b")), "b").select("a", "b"))
    return replaced.unionByName(inserted).where("a != b")


def _may_match(a: str, b: str, per_edit: int) -> Column:
    """Whether the lengths and letters of two lines leave it possible that they match."""
    edits = _edits(F.greatest(f"{a}.n", f"{b}.n"), per_edit)
    apart = [F.abs(F.col(f"{a}.letters.c{k}") - F.col(f"{b}.letters.c{k}")) for k in range(len(LETTERS))]
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= edits) & (sum(apart[1:], apart[0]) <= edits * 2)


def _pairs_with_heads(met: DataFrame, per_edit: int) -> DataFrame:
    """Candidate pairs of each line with one line for each of its keys.

    That is the earliest of all lines with the key or, depending on the key, of a half, a
    quarter and so on of them, so that a line that shares many keys with a large group
    meets lines from all over it.
    """
    parts = F.call_function("shiftleft", F.lit(1), F.pmod(F.shiftright("key", 1), F.lit(8)).cast("int"))
    part = F.pmod(F.xxhash64("h1", "key"), parts)
    heads = met.groupBy("key").agg(F.min(F.struct((part != 0).alias("other"), "first", "h1", "n", "letters")).alias("head"))
    return (met.alias("a").join(heads.select("key", "head.*").alias("b"), "key")
               .where((F.col("a.h1") != F.col("b.h1")) & _may_match("a", "b", per_edit))
               .select(F.col("a.h1").alias("a"), F.col("b.h1").alias("b")).distinct())


def _pairs_with_earlier(met: DataFrame, sizes: DataFrame, found: DataFrame, per_edit: int) -> DataFrame:
    """Candidate pairs of each line that isn't in ``found`` with all earlier ones that share
    a key. The lines of a key are dealt into blocks of about ``BLOCK``, each joined apart."""
    sized = met.join(sizes.where("count > 2").select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "key")
    later = (sized.join(found.select("h1").distinct(), "h1", "left_anti")
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    earlier = sized.withColumn("block", F.pmod(F.col("h1"), F.col("blocks")).cast("int"))
    return (later.alias("a").join(earlier.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block"))
                                  & (F.col("b.first") < F.col("a.first")) & _may_match("a", "b", per_edit))
                 .select(F.col("a.h1").alias("a"), F.col("b.h1").alias("b")).distinct())


def _without_common_ends(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with most of what the texts ``a`` and ``b`` have in common at their start and
    end taken off both, which leaves their edit distance as it is."""
    columns, width, cut = pairs.columns, F.col("width"), F.col("cut")
    pairs = pairs.withColumn("width", F.least(F.char_length(a), F.char_length(b)))
    for _ in range(5):
        pairs = (pairs.withColumn("width", F.shiftright(width, 1))
                      .withColumn("cut", F.when(F.left(a, width) == F.left(b, width), width).otherwise(0))
                      .withColumns({c: F.substring(c, cut + 1, F.char_length(c)) for c in (a, b)})
                      .withColumn("cut", F.when(F.right(a, width) == F.right(b, width), width).otherwise(0))
                      .withColumns({c: F.left(c, F.char_length(c) - cut) for c in (a, b)}))
    return pairs.select(*columns)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, most: float = 1.0,
                        chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and two more columns:
    ``dropped_lines`` and ``dropped_chars`` (of the dropped lines, without line ends).

    In the order of ids and places, a line is dropped when an earlier one equals it or
    is few edits (characters put in, taken out or replaced) away, whether that one stays
    or not. The longer line's length gives their number: one for every ``chars_per_edit``
    characters, and fewer in long lines (by default 1 from 20 characters on, 3 from 60, 6
    from 180, 10 from 500); lines shorter than that only when they are equal. Lines end at "\\n"; those with fewer than ``min_chars`` characters, such as
    blank lines and brackets, always stay. A null text stays null and a null id comes
    first. Rows that repeat both id and text are one document. A text that would lose more
    than the share ``most`` of its characters is left whole. Columns named as the new
    ones are replaced; all others pass through.

    Equal lines are grouped by a 128-bit hash. Only lines that share a segment with a
    different line are compared as texts, by Spark's edit distance with a threshold: first
    with one line for each key, then, if none of those matches, with all earlier ones.
    Comparing two lines that may match takes time with the square of the length between
    their first and last difference.
    """
    scratch = Scratch(docs.sparkSession, "drop_repeated_lines")
    text = F.col(text_col)
    places = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("th"), F.posexplode(F.split(text, "\n", -1)))
                  .toDF("id", "th", "pos", "line").where(F.char_length("line") >= min_chars)
                  .withColumn("h1", F.xxhash64("line")).withColumn("h2", F.xxhash64(F.lit(2), F.col("line"))))
    lines = scratch.keep(places.groupBy("h1", "h2").agg(F.min(F.struct("id", "th", "pos")).alias("first"),
                                                        F.count(F.lit(1)).alias("n")), "lines")

    filed = _filed(places, min_chars, chars_per_edit)
    shared = (filed.groupBy("key").agg(F.min("h1").alias("lo"), F.max("h1").alias("hi"))
                   .where("lo != hi").select("key"))
    shared = scratch.keep(shared, "shared")
    keys = scratch.keep(filed.join(_if_small(shared, F.lit(1)), "key").distinct(), "keys")
    few_lines = scratch.keep(keys.select("h1").distinct(), "few_lines")
    suspects = scratch.keep(
        places.join(_if_small(few_lines, F.lit(1)), "h1").groupBy("h1", "h2").agg(F.any_value("line").alias("line"))
              .join(lines.drop("n"), ["h1", "h2"])
              .select("*", F.char_length("line").alias("n"), _letters(F.col("line")).alias("letters")), "suspects")

    def later_ones(pairs: DataFrame) -> DataFrame:
        """(h1, h2) of the later line of each pair that matches."""
        place = F.struct("first", "h1", "h2")
        # A sort-merge join deals the comparisons evenly, however few bytes the pairs have.
        texts = (pairs.join(suspects.select(F.col("h1").alias("b"), F.col("line").alias("y"), place.alias("b_place")), "b")
                      .join(suspects.select(F.col("h1").alias("a"), F.col("line").alias("x"), place.alias("a_place")).hint("merge"), "a")
                      .select(F.greatest("a_place", "b_place").alias("l"), "x", "y",
                              _edits(F.greatest(F.char_length("x"), F.char_length("y")), chars_per_edit).alias("edits")))
        # The distance is filtered after the grouping: a filter on the shortened texts would
        # be moved below the steps that shorten them and repeat each for every later one.
        return (_without_common_ends(texts, "x", "y")
                .groupBy("l.h1", "l.h2").agg(F.max(F.call_function("levenshtein", "x", "y", "edits")).alias("distance"))
                .where("distance >= 0").select("h1", "h2"))

    sizes = scratch.keep(keys.groupBy("key").count(), "sizes")
    crowded = (F.col("count") > CROWD) & (F.col("key").bitwiseAND(F.lit(1)) == 1)
    crowd = keys.join(sizes.where(crowded), "key").select("h1").distinct()
    sizes = sizes.where(~crowded)
    met = scratch.keep(keys.join(sizes.select("key"), "key").join(suspects.select("h1", "first", "n", "letters"), "h1"), "met")
    found = scratch.keep(later_ones(_pairs_with_heads(met, chars_per_edit).unionByName(
        _crowded_pairs(suspects.join(crowd, "h1", "left_semi"))).distinct()), "found")
    rest = later_ones(_pairs_with_earlier(met, sizes, found, chars_per_edit))
    later = found.unionByName(rest).distinct().withColumn("near", F.lit(True))
    marked = scratch.keep(lines.join(later, ["h1", "h2"], "left")
                               .where((F.col("n") > 1) | F.col("near")), "marked")

    dropped = scratch.keep(places.select("h1", "h2", "id", "th", "pos", F.char_length("line").alias("chars"))
                     .join(marked, ["h1", "h2"])
                     .where(F.col("near") | ~F.struct("id", "th", "pos").eqNullSafe(F.col("first")))
                     .groupBy("id", "th", "pos").agg(F.first("chars").alias("chars"))
                     .groupBy("id", "th").agg(F.sort_array(F.collect_list("pos")).alias("places"),
                                              F.sum("chars").alias("chars")), "dropped")
    columns = [c for c in docs.columns if c not in ("dropped_lines", "dropped_chars")]
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns if c != text_col)).alias("doc"),
                      F.col(id_col).alias("own_id"), F.xxhash64(text).alias("own_th"), text.alias("own_text"))
    found = own.join(_if_small(dropped, F.size("places") + 3), F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_th") == F.col("th"))
                     & (F.col("chars") <= F.char_length("own_text") * F.lit(float(most))), "left")
    # What stays are the runs of lines between the dropped places.
    ends = F.concat(F.array(F.lit(-1)), "places", F.array(F.size("all")))
    runs = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda k: F.slice(
        "all", F.element_at("ends", k) + 2, F.element_at("ends", k + 1) - F.element_at("ends", k) - 1))
    left = (found.withColumn("all", F.when(F.col("places").isNotNull(), F.split("own_text", "\n", -1)))
                 .withColumn("ends", ends)
                 .withColumn("left", F.when(F.col("places").isNull(), F.col("own_text"))
                                      .otherwise(F.array_join(F.flatten(runs), "\n"))))
    return left.select(*(F.col("left").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in columns),
                       F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("dropped_lines"),
                       F.coalesce("chars", F.lit(0)).cast("long").alias("dropped_chars"))
