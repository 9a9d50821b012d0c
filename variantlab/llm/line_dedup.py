"""Removal of repeated lines by a deletion-neighbourhood join.

Of all lines of all documents that are equal, or that one inserted, deleted or
replaced character turns into each other, the earliest (by doc_id, then line
number) stays.  A line goes when any earlier line is that close to it, whether
or not that one stays itself.

Two lines are within one edit exactly if deleting the same position of both
gives the same text (a replacement), or deleting one character of the longer
gives the shorter.  So lines emit their deletion variants as hashed keys, and
equal keys meet.  Each meeting names only the earliest line for all others, so
a key with many lines gives no pairs.

Emitting a variant per character of a corpus would multiply it.  Lines are
therefore cut into parts first: one edit leaves all parts but one as they are,
so only lines that share all other parts with another line can have a partner.
All lines are compared in COARSE parts, those left over again in FINE ones, and
what still has a partner emits variants, only for the part in question.

All steps are DataFrame expressions; texts move between tasks only for lines
that may have a partner.  Results: lines without words are never removed, nor
are NULL texts; lines under ``min_chars`` characters count as repeated only
when equal.  A NULL doc_id comes last, and rows that share doc_id share their
positions, so that equal lines at the same position all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.llm.common import WORD, bound, broadcast_if_small, written

COARSE, FINE = 4, 16
_LAST_ID = (1 << 63) - 1


def _document() -> list[Column]:
    """What tells documents apart, also those that share an id or have none."""
    return [F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_hash")]


def _lines(docs: DataFrame) -> DataFrame:
    """doc, text_hash, line_no and line of every line that has words."""
    texts = docs.select(*_document(), "text")
    return texts.select("doc", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(WORD))


def _identity(line: Column) -> list[Column]:
    return [F.xxhash64(line).alias("h"), F.xxhash64(F.lit(1), line).alias("g")]


def _edited_part(length: Column, role: Column, segments: int) -> tuple[Column, Column, Column]:
    """(longer, start, end) of a line's part in a role.  Of two lines one edit
    apart the shorter length counts, so each line has ``segments`` roles as the
    shorter or an equally long one, and as many as the longer one."""
    longer = F.floor(role / segments).cast("int")
    base, segment = length - longer, role % segments
    return longer, F.floor(base * segment / segments).cast("int"), F.floor(base * (segment + 1) / segments).cast("int")


def _outside(line: Column, length: Column, role: Column, segments: int) -> Column:
    """Hash of all text outside a part: what a line shares with one whose edit
    lies inside."""
    longer, start, end = _edited_part(length, role, segments)
    after = length - longer - end
    return F.xxhash64(length - longer, start, end, F.substr(line, F.lit(1), start), F.substr(line, length - after + 1, after))


def _partnered(lines: DataFrame) -> DataFrame:
    """(h, roles): the roles of each line in which another one has the same
    ``parts``.  A line has few roles, and a key is only counted."""
    keyed = lines.select("h", F.posexplode("parts").alias("role", "outside"))
    shared = keyed.groupBy("outside").agg(F.count("*").alias("lines")).where("lines > 1").select("outside")
    return keyed.join(shared, "outside", "left_semi").groupBy("h").agg(F.collect_list("role").alias("roles"))


def _variants(line: Column, length: Column, role: Column) -> Column:
    """(position, variant) of the texts to compare: as the longer line, the text
    without one character; as the other, the same with the position kept, and
    the whole line (position -1) for longer ones to meet."""
    longer, start, end = _edited_part(length, role, FINE)
    cut = F.transform(
        F.sequence(start, end),
        lambda i: F.struct(
            F.when(longer == 1, -1).otherwise(i).alias("position"),
            F.xxhash64(F.concat(F.substr(line, F.lit(1), i), F.substr(line, i + 2, length))).alias("variant"),
        ),
    )
    whole = F.array(F.struct(F.lit(-1).alias("position"), F.xxhash64(line).alias("variant")))
    return F.when(longer == 1, F.array_distinct(cut)).otherwise(F.concat(F.slice(cut, F.lit(1), end - start), whole))


def _near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(h, g) of distinct lines with an earlier line one edit away, and that
    line's place (of_doc, of_line)."""
    places = written(firsts.join(_partnered(firsts), "h").select("h", "g", "doc", "line_no"), "partnered-lines")
    found = _lines(docs).join(broadcast_if_small(places), ["doc", "line_no"]).where(F.xxhash64("line") == F.col("h"))
    texts = written(found.withColumn("length", F.length("line")), "line-texts")
    line, length = F.col("line"), F.col("length")
    fine = F.transform(F.sequence(F.lit(0), F.lit(2 * FINE - 1)), lambda role: _outside(line, length, role, FINE))
    place, role = F.struct("doc", "line_no"), F.col("role")
    met = (
        texts.join(_partnered(texts.select("h", fine.alias("parts"))), "h")
        .select("doc", "line_no", "line", "length", F.explode("roles").alias("role"))
        .select("doc", "line_no", F.floor(role / FINE).alias("longer"), F.inline(_variants(line, length, role)))
    )
    # A key has few lines: those that one more character at one place makes.
    same = Window.partitionBy("variant", "position")
    rival = F.when(F.col("position") >= 0, F.min(place).over(same)).otherwise(
        F.when(F.col("longer") == 1, F.min(F.when(F.col("longer") == 0, place)).over(same)).otherwise(
            F.min(F.when(F.col("longer") == 1, place)).over(same)
        )
    )
    earlier = (
        met.withColumn("rival", rival)
        .where(F.col("rival") < place)
        .groupBy("doc", "line_no")
        .agg(F.min("rival").alias("rival"))
        .select("doc", "line_no", F.col("rival.doc").alias("of_doc"), F.col("rival.line_no").alias("of_line"))
    )
    own = texts.select("doc", "line_no", "h", "g", "line")
    other = texts.select(F.col("doc").alias("of_doc"), F.col("line_no").alias("of_line"), F.col("line").alias("of_text"))
    verified = earlier.join(own, ["doc", "line_no"]).join(other, ["of_doc", "of_line"])
    return verified.where(F.levenshtein("line", "of_text", 1) == 1).select("h", "g", "of_doc", "of_line").dropDuplicates(["h", "g"])


def _named(doc: str) -> Column:
    return F.when(F.col(doc) != _LAST_ID, F.col(doc))


def _repeats(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that an earlier one repeats, by doc, text_hash and line_no,
    with the place of its first equal line (first_doc, first_line), that of an
    earlier line one edit away (of_doc, of_line) and whether it ``is_first``."""
    lines = _lines(docs)
    parts = F.when(F.length("line") >= min_chars, F.array(*(_outside(F.col("line"), F.length("line"), F.lit(r), COARSE) for r in range(2 * COARSE)))).otherwise(F.array())
    marked = lines.select("doc", "line_no", *_identity(F.col("line")), parts.alias("parts"))
    firsts = written(
        marked.groupBy("h", "g")
        .agg(F.min(F.struct("doc", "line_no")).alias("place"), F.any_value("parts").alias("parts"))
        .select("h", "g", "place.doc", "place.line_no", "parts"),
        "distinct-lines",
    )
    near = _near_lines(docs, firsts)
    known = firsts.select("h", "g", F.col("doc").alias("first_doc"), F.col("line_no").alias("first_line")).join(near, ["h", "g"], "left")
    is_first = (F.col("doc") == F.col("first_doc")) & (F.col("line_no") == F.col("first_line"))
    return (
        lines.select("doc", "text_hash", "line_no", *_identity(F.col("line")))
        .join(known, ["h", "g"])
        .where(~is_first | F.col("of_doc").isNotNull())
        .withColumn("is_first", is_first)
    )


def repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Every line that an earlier one repeats: doc_id, line_no (from 0), the
    earlier line's document and number (of_doc_id, of_line) and edits (0 or 1)."""
    return _repeats(docs, min_chars).select(
        _named("doc").alias("doc_id"),
        "line_no",
        F.when(F.col("is_first"), _named("of_doc")).otherwise(_named("first_doc")).alias("of_doc_id"),
        F.when(F.col("is_first"), F.col("of_line")).otherwise(F.col("first_line")).alias("of_line"),
        F.col("is_first").cast("int").alias("edits"),
    )


def _without_gone(lines: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """The documents, all of them, without the lines that earlier ones repeat.

    ``n_chars`` follows the text.  A document that only repeats others ends
    with an empty text.
    """
    # At most one number for each line of a text, whatever the ids.
    gone = _repeats(docs, min_chars).groupBy("doc", "text_hash").agg(F.collect_set("line_no").alias("_gone"))
    doc, text_hash = _document()
    joined = docs.join(gone.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text"), "_gone"), (doc == F.col("_doc")) & (text_hash == F.col("_text")), "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(bound(F.split("text", "\n"), _without_gone))
    cleaned = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
