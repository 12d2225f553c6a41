"""Line deduplication: lines that repeat earlier ones up to a few edits.

Two lines are near copies if at most ``max_edits`` characters have to be
inserted, deleted or replaced to turn one into the other.  Cut into
``max_edits + 1`` segments, one of them must then stand unchanged in the other
line, near its own place.  So every distinct line is stored under its segments
and looks up the substrings of its own that could be another line's segment,
for each length in reach.  Only lines that meet this way are compared.

In shorter lines an edit changes more of the meaning, so they may differ in one only, and
the shortest not at all.  Lines with different digits are never near copies: dates,
amounts and numbered lines say different things.  The digits are part of what lines are looked up
by, so a long list of numbered lines costs no more than other lines.

Of near copies, the line that stands first stays.  A line goes only if it is a near
copy of one that stays, not by way of others.

All steps are DataFrame expressions.  Lines travel as hashes; texts are read
again only for lines that meet another one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sizes import broadcast_if_small, is_small
from quarry.session import cut_lineage

MAX_EDITS = 2
#: Shorter lines are near copies only if one edit apart.
MIN_CHARS = 30
#: Still shorter lines repeat only if equal: one edit turns many a word into another.
SHORT_CHARS = 10
#: Rounds in which the first of near copies stays.  Where lines change little by little over a long
#: stretch, each waits for the one before; after these rounds chance decides which of them stay.
FIRST_ROUNDS = 8
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, line_no, line)`` of every line that isn't blank, without outer white space."""
    split = F.posexplode(F.split(text_column, "\n"))
    return (
        docs.select(F.col(id_column).alias("doc_id"), split.alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where("line <> ''")
    )


def _line_id() -> Column:
    return F.unhex(F.md5(F.col("line").cast("binary")))


def _digits(line: str) -> Column:
    return F.regexp_replace(line, "[^0-9]+", "")


def _keys(max_edits: int) -> list[tuple[Column, bool]]:
    """Keys under which a line looks others up; those marked true are also its own segments.

    A key holds a segment's number, the length of the line it is cut from, its
    characters and the line's digits.  A line looks up only lines up to ``max_edits`` shorter.  How far a
    segment can have moved is bounded by the edits left of it and right of it.
    """
    line, size, parts = F.col("line"), F.char_length("line"), max_edits + 1
    found = []
    for shorter in range(max_edits + 1):
        length = size - shorter
        for i in range(parts):
            start = F.floor(length * i / parts).cast("int")
            end = F.floor(length * (i + 1) / parts).cast("int")
            for move in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1):
                text = F.substring(line, start + move + 1, end - start)
                found.append((F.xxhash64(F.lit(parts), F.lit(i), length, text, "digits"), shorter == 0 and move == 0))
    return found


def near_lines(docs_lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, short_chars: int = SHORT_CHARS) -> DataFrame:
    """Links ``(a, b)`` between the ids of different lines with the same digits.

    They are at most ``max_edits`` apart, or one where the shorter has fewer than
    ``min_chars`` characters; it has ``short_chars`` at least.
    """
    size = F.char_length("line")
    keys = [(F.when(size >= min_chars, key), own) for key, own in _keys(max_edits)]
    if short_chars < min_chars:
        keys += [(F.when(size <= min_chars, key), own) for key, own in _keys(1)]
    named = [(key.alias(f"key_{i}"), own) for i, (key, own) in enumerate(keys)]
    # Equal lines have equal keys, so a minimum keeps them and a line with very many copies is
    # one row per task.
    distinct = cut_lineage(
        docs_lines.where(size >= min(short_chars, min_chars))
        .withColumn("digits", _digits("line"))
        .select(_line_id().alias("id"), *[key for key, _ in named])
        .groupBy("id")
        .agg(*[F.min(f"key_{i}").alias(f"key_{i}") for i in range(len(named))]),
        "line-segments",
    )
    at = F.explode(F.array(*[F.struct(F.col(f"key_{i}").alias("key"), F.lit(own).alias("own")) for i, (_, own) in enumerate(named)]))
    rows = distinct.select(F.xxhash64("id").alias("line_hash"), at.alias("at")).select("at.key", "at.own", "line_hash").where("key is not null")
    # Few keys are a segment of one line and looked up by another; only their lines go on.
    shared = cut_lineage(
        rows.groupBy("key")
        .agg(F.max("own").alias("own"), F.min("line_hash").alias("low"), F.max("line_hash").alias("high"))
        .where("own and low <> high")
        .select("key"),
        "shared-segments",
    )
    met = cut_lineage(rows.join(broadcast_if_small(shared), "key", "left_semi"), "segment-lines")
    wanted = cut_lineage(met.select("line_hash").distinct(), "candidate-lines")
    texts = cut_lineage(
        docs_lines.select("line", _line_id().alias("id"))
        .withColumn("line_hash", F.xxhash64("id"))
        .join(broadcast_if_small(wanted), "line_hash", "left_semi")
        .distinct(),
        "candidate-texts",
    )
    met = met.join(texts, "line_hash")
    stored = met.where("own").select("key", F.col("id").alias("a"), F.col("line").alias("line_a"))
    asking = met.select("key", F.col("id").alias("b"), F.col("line").alias("line_b"))
    allowed = F.when(F.least(F.char_length("line_a"), F.char_length("line_b")) >= min_chars, max_edits).otherwise(1)
    close = F.levenshtein("line_a", "line_b", max_edits).between(0, allowed) & (_digits("line_a") == _digits("line_b"))
    # Compared within the join, so that lines that merely share a segment never become rows.
    found = stored.join(asking, (stored["key"] == asking["key"]) & (F.col("a") != F.col("b")) & close)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def replaced_lines(links: DataFrame, places: DataFrame) -> DataFrame:
    """``(id, by)``: lines that go, and the place of the linked line that stays for each.

    ``places(id, place)`` says where each line stands first.  A line stays if none
    linked to it stays before it.
    """
    for end in "ab":
        links = links.join(places.select(F.col("id").alias(end), F.col("place").alias(f"place_{end}")), end)
    links = cut_lineage(links, "placed-links")
    gone = []
    for turn in count():
        order = [[F.col(f"place_{x}").alias("order")] if turn < FIRST_ROUNDS else [] for x in "ab"]
        a, b = (
            F.struct(*first, F.xxhash64(x).alias("chance"), F.col(x).alias("id"), F.col(f"place_{x}").alias("place"))
            for first, x in zip(order, "ab")
        )
        ordered = links.select(F.least(a, b).alias("early"), F.greatest(a, b).alias("late"))
        waiting = ordered.select(F.col("late.id").alias("id")).distinct()
        decided = ordered.join(waiting, F.col("early.id") == F.col("id"), "left_anti")
        gone.append(cut_lineage(decided.groupBy("late.id").agg(F.min("early.place").alias("by")), "replaced-lines"))
        for end in "ab":
            links = links.join(gone[-1].select(F.col("id").alias(end)), end, "left_anti")
        links = cut_lineage(links, "open-links")
        if links.isEmpty():
            return reduce(DataFrame.unionByName, gone)


def repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, line_no, first_doc, first_line)`` of every line that repeats another one.

    A line repeats an equal one that stands before it, or one with the same digits that is at
    most ``max_edits`` away from it; one edit where either is shorter than ``min_chars``, and none below
    ``SHORT_CHARS``.  First is what stands first in the document with the smallest id.  The line
    that stays is returned as ``first_doc`` and ``first_line``, and is itself never returned.  Blank lines
    never repeat.  Line numbers count from 0.  Null and empty texts have no lines.  Lines of rows equal
    in id and text stand at the same places, so what stays in one stays in all.
    """
    all_lines = lines(docs, id_column, text_column)
    links = cut_lineage(near_lines(all_lines, max_edits, min_chars), "near-lines")
    placed = all_lines.select("doc_id", "line_no", _line_id().alias("id"))
    several = placed.groupBy("id").count().where("count > 1").select("id")
    linked = links.select(F.explode(F.array("a", "b")).alias("id"))
    shared = cut_lineage(several.unionByName(linked).distinct(), "shared-lines")
    members = cut_lineage(placed.join(shared, "id"), "shared-places")
    places = cut_lineage(members.groupBy("id").agg(F.min(F.struct("doc_id", "line_no")).alias("place")), "first-places")
    first = places.join(replaced_lines(links, places), "id", "left").select("id", F.coalesce("by", "place").alias("first"))
    return (
        members.join(cut_lineage(first, "lines-that-stay"), "id")
        .where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("first")))
        .select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc"), F.col("first.line_no").alias("first_line"))
    )


def without_repeats(docs: DataFrame, repeats: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, dropped)``: texts without their repeated lines, and those lines' numbers.

    A document whose lines all repeat has an empty text; a null text stays null.
    """
    repeats = cut_lineage(repeats.select(F.col("doc_id").alias("repeat_id"), "line_no"), "repeats")
    dropped = repeats.groupBy("repeat_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))
    if is_small(repeats):
        dropped = F.broadcast(dropped)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.split(text_column, "\n").alias("lines"))
    none = F.array().cast("array<int>")
    found = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("repeat_id")), "left").withColumn("dropped", F.coalesce("dropped", none))
    places = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1))
    kept = F.when(F.size("dropped") > 0, F.transform(F.array_except(places, "dropped"), lambda i: F.get("lines", i))).otherwise(F.col("lines"))
    return found.select("doc_id", F.array_join(kept, "\n").alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "dropped")
