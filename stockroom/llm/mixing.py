"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.7 times its words takes each document once, and
0.7 of a further copy. Rounding every document by itself would miss the target
by chance. Here two documents of a source meet and one hands words to the other
until one of them is a whole copy or none; the other goes on to the next. Words
are only moved, so the source's total stays, and the direction is drawn so that
every document keeps its expected share. Documents meet in blocks of a bounded
size, and what each block has left over meets in the next level's blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.llm.text import read_corpus, word_count
from stockroom.operators.ordered import running
from stockroom.session import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken so many times at most.
MOST_COPIES = 3
#: Documents that meet in one block, on average.
BLOCK = 64
#: Documents of a source that are taken or left once more to make up for its last unit.
CORRECTIONS = 3
#: Parts that a source is dealt into when its units are joined with facts about it.
SPREAD = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target, documents)``, one row per source.

    ``sizes`` has ``source`` and ``size``. Targets share the whole corpus' size
    by weight. A target stops at ``most`` times its source's size, and the
    excess is shared by the others, again by weight: sources are filled in the
    order of that limit per weight. The null source comes last. The windows
    see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = per_source.withColumn("level", left / weight_left).withColumn(
        "full", F.col("level") * F.col("weight") >= limit)
    shared = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), F.col("level")))).over(everything)
    return level.withColumn("target", F.when(F.col("full"), limit).otherwise(shared["level"] * F.col("weight"))) \
        .select("source", F.col("source_size").cast("long").alias("source_size"), "target", "documents")


def _uniform(*parts: Column) -> Column:
    """A number from 0 to under 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One meeting: ``state.open`` and ``other`` exchange words until one is settled."""
    one = state["open"]
    have, room = one["words"], one["size"] - one["words"]
    theirs, their_room = other["words"], other["size"] - other["words"]
    gain, loss = F.least(room, theirs), F.least(have, their_room)
    gains = _uniform(one["key"], other["key"], F.lit(seed)) * (gain + loss) < loss
    moved = F.when(gains, gain).otherwise(-loss)
    settled = F.when(gains, room <= theirs).otherwise(have <= their_room)

    def changed(unit: Column, words: Column) -> Column:
        return unit.withField("words", words)

    one_after, other_after = changed(one, have + moved), changed(other, theirs - moved)
    # the settled one holds all of its words or none
    done = F.when(settled, changed(one, F.when(gains, one["size"]).otherwise(F.lit(0.0)))) \
        .otherwise(changed(other, F.when(gains, F.lit(0.0)).otherwise(other["size"])))
    return F.when(one.isNull(), F.struct(other.alias("open"), state["done"].alias("done"))).otherwise(
        F.struct(F.when(settled, other_after).otherwise(one_after).alias("open"),
                 F.array_append(state["done"], done).alias("done")))


def round_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle the part copies of ``units`` to whole copies or none.

    ``units`` has ``group``, ``blocks`` (first-level blocks of the group) and
    ``unit``, a struct of at least ``key`` (long), ``size`` (double, over 0) and
    ``words`` (double, 0 to ``size``: the part to take). Returns ``unit`` with
    ``words`` 0 or ``size``. Meetings keep the sum of ``words`` of a group. Its
    last unit is left out, and units of about the missing size are added, or
    taken back, in its place.
    """
    most = units.agg(F.max("blocks")).first()[0] or 1
    unit_type = units.schema["unit"].dataType.simpleString()
    level = units.select("group", F.pmod(F.xxhash64(F.col("unit.key"), F.lit(seed)), "blocks").alias("block"), "unit")
    settled, last = [], False
    while not last:
        last = most <= 1
        start = F.struct(F.lit(None).cast(unit_type).alias("open"), F.array().cast(f"array<{unit_type}>").alias("done"))
        met = materialize(
            level.groupBy("group", "block").agg(F.collect_list("unit").alias("all"))
            .select("group", "block", F.aggregate(
                F.array_sort("all", lambda a, b: F.when(a["size"] != b["size"], F.signum(b["size"] - a["size"]).cast("int"))
                             .when(a["key"] < b["key"], F.lit(-1)).when(a["key"] > b["key"], F.lit(1)).otherwise(F.lit(0))),
                start, lambda s, u: _meet(s, u, seed)).alias("met")))
        settled.append(met.select("group", F.explode("met.done").alias("unit")))
        level = met.select("group", F.floor(F.col("block") / BLOCK).alias("block"), F.col("met.open").alias("unit"))
        most = -(-most // BLOCK)
    missing = level.select("group", F.col("unit.words").alias("missing"))
    settled.append(level.select("group", F.col("unit").withField("words", F.lit(0.0)).alias("unit")))
    result = materialize(reduce(DataFrame.unionByName, settled))
    for _ in range(CORRECTIONS):
        result, missing = _correct(result, missing)
    return result.select("unit")


def _with_group(units: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join ``facts``, one row per group, so that a large group is spread over many tasks."""
    part = F.pmod(F.xxhash64("unit.key"), F.lit(SPREAD)).cast("int")
    return units.withColumn("part", part).join(
        facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), ["group", "part"], how).drop("part")


def _correct(units: DataFrame, missing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Switch, in each group, the unit that brings ``missing`` closest to 0, if any does."""
    change = F.when(F.col("unit.words") > 0, -F.col("unit.size")).otherwise(F.col("unit.size"))
    rest = F.col("missing") - change
    best = (_with_group(units, missing, "inner").where(F.abs(rest) < F.abs("missing"))
            .groupBy("group").agg(F.min(F.struct(F.abs(rest).alias("off"), F.col("unit.key").alias("key"),
                                                 rest.alias("rest"))).alias("best"))
            .select("group", F.col("best.key").alias("switched"), F.col("best.rest").alias("rest")))
    best = materialize(best)
    other = F.when(F.col("unit.words") > 0, F.lit(0.0)).otherwise(F.col("unit.size"))
    after = _with_group(units, best, "left").select("group", F.when(
        F.col("unit.key") == F.col("switched"), F.col("unit").withField("words", other)).otherwise(F.col("unit")).alias("unit"))
    return materialize(after), materialize(missing.join(best, "group", "left").select(
        "group", F.coalesce("rest", "missing").alias("missing")))


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                 seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, text_hash, repeats, size, source_size, target,
    copies``, one row for all ``repeats`` identical rows of ``docs``, with the
    copies of all of them together; see :func:`own_copies`. Texts without words have size 0 and don't count
    towards a target; they are taken by a draw of their own. Reruns agree.
    """
    same = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
                       .groupBy("doc_id", "source", "text_hash", "size").agg(F.count("*").alias("repeats")))
    targets = source_targets(same.select("source", (F.col("size") * F.col("repeats")).alias("size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = materialize(
        same.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("key", F.xxhash64("doc_id", "text_hash", "source"))
        .withColumn("wanted", rate * F.col("repeats"))
        .withColumn("whole", F.floor("wanted")).withColumn("part", F.col("wanted") - F.col("whole")))
    facts = ["doc_id", "source", "text_hash", "repeats", "source_size", "target", "whole"]
    mass = F.col("size").cast("double")
    unit = F.struct(*facts, "key", F.col("size").alias("words_each"), mass.alias("size"), (mass * F.col("part")).alias("words"))
    open_ = (F.col("part") > 0) & (F.col("size") > 0)
    rounded = round_copies(planned.where(open_).select(
        F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("group"), F.ceil(F.col("documents") / BLOCK).alias("blocks"), unit.alias("unit")), seed)
    own_draw = (_uniform(F.col("key"), F.lit(seed)) < F.col("part")).cast("long")
    return (rounded.select(*[f"unit.{c}" for c in facts], F.col("unit.words_each").alias("size"),
                           (F.col("unit.whole") + (F.col("unit.words") > 0).cast("long")).alias("copies"))
            .unionByName(planned.where(~open_).select(*facts, "size", (F.col("whole") + own_draw).alias("copies")))
            .drop("whole"))


def own_copies(row: Column) -> Column:
    """How many of the ``copies`` of identical rows go to the one numbered ``row``, from 1."""
    return F.floor(F.col("copies") / F.col("repeats")) + (row <= F.col("copies") % F.col("repeats")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all columns kept."""
    copies = mixed_copies(docs, weights, most, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"), "copies", "repeats")
    packed = docs.select(F.struct(*docs.columns).alias("kept"), F.xxhash64("text").alias("own_hash"))
    taken = (packed.join(copies, (F.col("own_hash") == F.col("_hash")) & F.col("kept.doc_id").eqNullSafe(F.col("_id"))
                         & F.col("kept.source").eqNullSafe(F.col("_source")))
             .select("kept", "copies", "repeats", F.xxhash64("_id", "_source", "_hash").alias("same")))
    single = taken.where("repeats = 1").select("kept", "copies")
    if not copies.where("repeats > 1").isEmpty():
        numbered = running(taken.where("repeats > 1").withColumn("tie", F.xxhash64("kept")), "same", ["tie"], {"row": F.lit(True)})
        single = single.unionByName(numbered.select("kept", own_copies(F.col("row")).alias("copies")))
    return (single.where("copies > 0").select("kept", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("kept.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix over all documents: words available, targets, and words taken, repeats counted."""
    found = mixed_copies(read_corpus(spark, base))
    return (found.select("*", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("row"))
            .select("doc_id", "size", "source_size", "target",
                    (own_copies(F.col("row")) * F.col("size")).alias("taken"), "source", own_copies(F.col("row")).alias("copies")))
