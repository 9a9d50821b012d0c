"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size says how often each of its documents
should be taken, usually not a whole number.  Whole copies are given to every
document; the fractions left over are rounded dependently: two documents meet,
and words' worth of probability moves from one to the other at random, so that
each keeps its expected share, their sum stays the same and one of the two
becomes whole.  The other goes on to the next.  This happens in small groups
of one source; what each leaves over meets again one level up, until one
document a source is left, which a last draw decides.  A source's words thus
end within one document of its target.

Everything is a DataFrame expression.  Draws are hashes of the document and a
seed, so reruns agree.

Results: NULL texts and texts without words have size 0 and are taken 0 times.
NULL is a source of its own, after all others.  Rows that agree in id, source
and text are rounded as one group, and the first few of them get the extra copy.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantlab.llm.common import word_count, written

# Documents that meet in one group of the reduction tree, on average.
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target, n_units) from the documents' sizes.

    Sources share ``share`` times all words by weight; none gets above ``most``
    times its own size, and what it cannot take is shared again by weight.
    Filling sources in order of capacity per weight reaches that end directly.
    The input of the windows has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count("*").alias("n_units"))
    everything = Window.partitionBy(F.lit(0))
    ranked = sources.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double")
    ).withColumn("room", F.col("source_size") * F.lit(float(most)))
    fill = everything.orderBy(F.col("room") / F.col("weight"), "rank")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", left / weight_left)
    # From the first source that keeps below its room on, all get the same level.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("room"), F.struct(F.col("room") / F.col("weight"), "rank", "level"))).over(everything)
    target = F.least("room", F.coalesce(open_level["level"] * F.col("weight"), F.col("room")))
    return ranked.select("source", "source_size", target.alias("target"), "n_units")


def _draw(unit: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the unit's key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(unit["key"], F.lit(seed)), 11) / F.lit(float(1 << 53))


def _meet(state: Column, unit: Column, seed: int) -> Column:
    """One step of pivotal rounding: the unit left over so far meets the next."""
    held = state["held"]
    a, b = held["size"], unit["size"]
    x, y = held["part"], unit["part"]
    up = F.least((1 - x) * a, y * b)
    down = F.least(x * a, (1 - y) * b)
    rises = _draw(unit, seed) * (up + down) < down
    # Whether the held unit is the one that becomes whole.
    held_whole = F.when(rises, (1 - x) * a <= y * b).otherwise(x * a <= (1 - y) * b)
    new_x = F.when(rises, F.when(held_whole, 1.0).otherwise(x + y * b / a)).otherwise(
        F.when(held_whole, 0.0).otherwise(x - (1 - y) * b / a)
    )
    new_y = F.when(rises, F.when(held_whole, y - (1 - x) * a / b).otherwise(0.0)).otherwise(
        F.when(held_whole, y + x * a / b).otherwise(1.0)
    )
    held_now, unit_now = held.withField("part", new_x), unit.withField("part", new_y)
    first = held.isNull()
    return F.struct(
        F.when(first, state["done"])
        .otherwise(F.concat(state["done"], F.array(F.when(held_whole, held_now).otherwise(unit_now))))
        .alias("done"),
        F.when(first, unit).when(held_whole, unit_now).otherwise(held_now).alias("held"),
    )


def _meeting(seed: int):
    return lambda state, unit: _meet(state, unit, seed)


def round_parts(units: DataFrame, largest_source: int, seed: int) -> DataFrame:
    """Round ``part`` (0 to 1) of each unit to 0 or 1, keeping each source's sum
    of size times part.  Units have key, source, size, part and other columns.
    """
    columns = units.columns
    fractional = (F.col("part") > 1e-12) & (F.col("part") < 1 - 1e-12) & (F.col("size") > 0)
    whole = [units.where(~fractional).withColumn("part", F.round("part"))]
    left, most, level = units.where(fractional), largest_source, 0
    while True:
        groups = -(-most // GROUP)
        unit_type = left.select(F.struct(*columns).alias("u")).schema["u"].dataType.simpleString()
        folded = (
            left.groupBy("source", F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(groups)).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("members"))
            .select(
                F.aggregate(
                    "members",
                    F.struct(
                        F.array().cast(f"array<{unit_type}>").alias("done"), F.lit(None).cast(unit_type).alias("held")
                    ),
                    _meeting(seed + level),
                ).alias("state")
            )
        )
        folded = written(folded.select(F.inline(F.concat("state.done", F.array("state.held")))), f"level-{level}")
        if groups == 1:
            last = F.when(fractional, (_draw(F.struct("key"), seed - 1) < F.col("part")).cast("double"))
            whole.append(folded.withColumn("part", F.coalesce(last, F.round("part"))))
            break
        whole.append(folded.where(~fractional).withColumn("part", F.round("part")))
        left, most, level = folded.where(fractional), groups, level + 1
    rounded = whole[0]
    for part in whole[1:]:
        rounded = rounded.unionByName(part)
    return rounded


def mixed_units(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document, without its text.

    One row for all rows that agree in doc_id, source and text (``key`` is
    their hash, ``n`` their number): size, source_size, target, ``copies`` that
    each gets and ``extra``, the number of them that get one more.
    """
    sizes = written(
        docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), F.xxhash64("doc_id", "source", "text").alias("key"))
        .groupBy("doc_id", "source", "size", "key")
        .agg(F.count("*").alias("n")),
        "sizes",
    )
    targets = written(source_targets(sizes, weights, share, most), "targets")
    largest = targets.agg(F.max("n_units")).first()[0] or 1
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        .withColumn("copies", F.floor("rate"))
        .withColumn("extras", (F.col("rate") - F.col("copies")) * F.col("n"))
        .withColumn("extra", F.floor("extras"))
        .withColumn("part", F.col("extras") - F.col("extra"))
        .select("key", "source", "size", "part", "doc_id", "n", "source_size", "target", "copies", "extra")
    )
    return round_parts(units, largest, seed).withColumn("extra", F.col("extra") + F.col("part").cast("bigint")).drop("part")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (words) for every document."""
    return (
        mixed_units(docs, **options)
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .withColumn("taken", F.col("size") * (F.col("copies") + (F.col("i") <= F.col("extra")).cast("bigint")))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it.

    Rows that agree in id, source and text come out together as often as all
    of them are taken.
    """
    taken = mixed_units(docs, **options).select(F.col("key").alias("_key"), (F.col("copies") * F.col("n") + F.col("extra")).alias("_taken"))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text")).dropDuplicates(["_key"])
    return (
        keyed.join(taken.where("_taken > 0"), "_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_taken"))))
        .select(docs.columns)
    )
