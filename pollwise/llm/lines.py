"""Remove lines that repeat an earlier line of the corpus, exactly or but for a few characters.

Equal lines of any length are counted by their hash; blank lines are layout and stay.
Two lines within k edits share one of k + 1 segments, shifted by k places at most.
Each line enters an index under its segments and looks up its own substrings where
such a segment can lie in lines of its length or a little less. What meets is
compared in full. Where too many lines meet, as those made from one template do,
they are cut into more segments instead, of which each enters only its rarest.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.common import WORD, few, join_listed, key_filter, with_filter, with_row_keys
from pollwise.session import written_once

MOST_EDITS = 2
#: Lines that differ are alike if they have this many characters for each edit allowed: in short ones, an edit makes another word or number.
CHARS_PER_EDIT = 20
#: Look-ups of one segment beyond which its lines are cut into more segments before they are compared.
CROWD = 400
#: Into how many segments, one step after the other; after the last, all that meet are compared.
FINER = (9, 27)


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0), text and key (a hash of the text) of every line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return lines.where(F.col("text").rlike(WORD)).withColumn("key", F.xxhash64("text"))


def _segment(length: Column, nth: int | Column, segments: int) -> tuple[Column, Column]:
    """First character (from 1) and size of a segment; the last segments take what is left over."""
    size, left = F.floor(length / segments), length % segments
    longer = F.greatest(F.lit(0), left - (segments - nth))  # longer segments before this one
    return size * nth + longer + 1, size + (F.lit(segments - nth) <= left).cast("int")


def shared_segments(most_edits: int) -> Column:
    """All (segment, own) of a line: hashes of substrings that can equal a segment of an equal or shorter line, and whether they are its own segments."""
    found, length = [], F.col("chars")
    for shorter in range(most_edits + 1):
        for nth in range(most_edits + 1):
            begin, size = _segment(length - shorter, nth, most_edits + 1)
            rest = most_edits - nth
            for shift in range(max(-nth, shorter - rest), min(nth, shorter + rest) + 1):
                text = F.substring("text", begin + shift, size)
                own = F.lit(shorter == 0 and shift == 0)
                found.append(F.struct(F.xxhash64(F.lit(nth), length - shorter, text).alias("segment"), own.alias("own")))
    return F.array(*found)


def close_to_earlier(lines: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """key of those ``lines`` (key, doc_id, line, text, chars; each text once) within ``most_edits`` edits of an earlier one.

    First only hashes meet, one row for each segment: most occur in one line.
    """
    segments = lines.select("key", F.explode(shared_segments(most_edits)).alias("at")).select("key", "at.segment")
    shared = segments.groupBy("segment").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n")).where("low != high")
    shared = written_once(shared.select("segment", (F.col("n") > CROWD).alias("crowded")), "shared-segments")
    entries = lines.withColumn("at", F.explode(shared_segments(most_edits))).select("key", "doc_id", "line", "text", "at.segment", "at.own")
    met = written_once(join_listed(entries, shared, "segment"), "shared-segments")
    found = [_close_pairs(met.where("not crowded"), most_edits)]
    for segments in FINER:
        crowd = written_once(met.where("crowded").dropDuplicates(["key"]).select("key", "doc_id", "line", "text"), "shared-segments")
        if crowd.isEmpty():
            break
        met = _rarest_segments(crowd, most_edits, segments, segments == FINER[-1])
        found.append(_close_pairs(met.where("not crowded"), most_edits))
    return reduce(DataFrame.union, found).distinct()


def _close_pairs(met: DataFrame, most_edits: int) -> DataFrame:
    """key of the lines that are close to an earlier one of those they meet in a segment.

    The texts are compared inside a semi-join, which never lists the pairs of a
    large family of similar lines.
    """
    before = F.struct("other.doc_id", "other.line") < F.struct("this.doc_id", "this.line")
    close = F.levenshtein("this.text", "other.text", most_edits) >= 0
    link = (F.col("this.segment") == F.col("other.segment")) & before & close
    # The line that looks up a segment is the longer one; either may be the earlier.
    one = met.alias("this").join(met.where("own").alias("other"), link, "left_semi")
    two = met.where("own").alias("this").join(met.alias("other"), link, "left_semi")
    return one.select("key").union(two.select("key"))


def _rarest_segments(lines: DataFrame, most_edits: int, segments: int, last: bool) -> DataFrame:
    """Where ``lines`` meet when each enters only the rarest of its ``segments``.

    So many edits leave one of any ``most_edits`` + 1 segments whole, so a line may choose
    them, and what a template has in common is never among them while enough else
    differs. Returns the rows of a line's look-ups, with own and crowded.
    """
    # An untouched segment is shifted by the edits before it, and those after it make up the rest of the difference in length.
    places = [(nth, shorter, shift) for nth in range(segments) for shorter in range(most_edits + 1)
              for shift in range(-most_edits, most_edits + 1) if abs(shift) + abs(shorter - shift) <= most_edits]
    at = F.explode(F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(place, ("nth", "shorter", "shift"), strict=True)]) for place in places]))
    length = F.length("text") - F.col("at.shorter")
    begin, size = _segment(length, F.col("at.nth"), segments)
    looked_up = lines.withColumn("at", at).select(
        *lines.columns, ((F.col("at.shorter") == 0) & (F.col("at.shift") == 0)).alias("own"),
        F.xxhash64("at.nth", length, F.substring("text", (begin + F.col("at.shift")).cast("int"), size.cast("int"))).alias("segment"))
    own = written_once(looked_up.where("own").select("key", "segment"), "shared-segments")
    rarest = Window.partitionBy("key").orderBy("n", "segment")
    chosen = own.join(own.groupBy("segment").agg(F.count("*").alias("n")), "segment").withColumn("nth", F.row_number().over(rarest)).where(
        F.col("nth") <= most_edits + 1).select("key", "segment", F.lit(True).alias("chosen"))
    chosen = written_once(chosen, "shared-segments")
    crowded = F.lit(False) if last else F.col("n") > CROWD
    entered = chosen.groupBy("segment").agg(F.count("*").alias("n")).select("segment", crowded.alias("crowded"))
    met = looked_up.join(entered, "segment").join(chosen, ["key", "segment"], "left")
    return written_once(met.select(*lines.columns, "segment", (F.col("own") & F.col("chosen").isNotNull()).alias("own"), "crowded"), "shared-segments")


def long_lines(docs: DataFrame, firsts: DataFrame, least_chars: int) -> DataFrame:
    """key, doc_id, line, text and chars of every text of a line of ``least_chars`` or more, once, where it occurs first.

    ``firsts`` has key, first (doc_id and line) and n of every line.
    """
    lines = split_lines(docs).withColumn("chars", F.length("text")).where(F.col("chars") >= least_chars)
    # Lines that occur once, the most by far, need no look-up.
    again = firsts.where("n > 1").select("key", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))
    is_first = "first_line is null or (doc_id <=> first_doc and line = first_line)"
    columns = ["key", "doc_id", "line", "text", "chars"]
    if few(again):
        return lines.join(F.broadcast(again), "key", "left").where(is_first).select(*columns)
    marked = with_filter(lines, written_once(key_filter(again, "key"), "lines"), "key", "again")
    repeated = written_once(marked.where("again").join(again, "key", "left").where(is_first).select(*columns), "lines")
    return marked.where("not again").select(*columns).union(repeated)


def repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """doc_id, line and near of every line of ``docs`` (doc_id, text) that repeats an earlier one.

    Earlier is a smaller doc_id, or the same and a smaller line number. ``near`` says
    that the earlier line differs a little; both then have CHARS_PER_EDIT characters
    or more for each of ``most_edits``. Blank lines do not count, and null texts have no lines.
    """
    places = written_once(split_lines(docs).select("doc_id", "line", "key"), "lines")
    place = F.struct("doc_id", "line")
    firsts = written_once(places.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")), "lines")
    distinct = long_lines(docs, firsts, CHARS_PER_EDIT * most_edits)
    near = written_once(close_to_earlier(distinct, most_edits).withColumn("near", F.lit(True)), "lines")
    copies = written_once(firsts.where("n > 1").select("key", "first").join(near, "key", "full"), "lines")
    return (
        join_listed(places, copies, "key").where(F.col("near") | (place != F.col("first")))
        .select("doc_id", "line", F.coalesce("near", F.lit(False)).alias("near"))
    )


def without_repeated_lines(docs: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``docs`` with their columns, without the lines that repeat earlier ones.

    A text of which nothing is left is empty; null texts stay null. Rows are documents
    of their own, also without a doc_id or with one that others have.
    """
    rows = with_row_keys(docs)
    found = repeated_lines(rows.select(F.col("_row").alias("doc_id"), "text"), most_edits)
    gone = found.groupBy(F.col("doc_id.nth").alias("_nth")).agg(F.collect_set("line").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda text, at: ~F.array_contains("_gone", at)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    return rows.withColumn("_nth", F.col("_row.nth")).join(gone, "_nth", "left").withColumn("text", text).select(*docs.columns)
