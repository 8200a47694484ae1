"""Mixing the sources of a corpus to target weights, dealt to output shards without a global shuffle order."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import broadcast_if_small, kept, word_count

# Places lie in [0, 2**62); the first bits choose a bin in the search for a cut.
PLACE_BITS, BIN_BITS = 62, 12
BLOCKS_PER_SHARD = 64
# Searches for documents that still fit into what a source's target lacks.
ROUNDS = 4


def place_of(seed: int) -> Column:
    """A document's place in its source's random order, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame, weights: list[int], most_repeats: int) -> DataFrame:
    """Sources with ``source_size`` and ``target`` words.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the words of all of them. No target exceeds ``most_repeats`` times its
    source; the excess goes to the others by weight. Ordered by where they meet
    that limit, the level that fills the total is the highest one reached by
    capping the sources before each.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*map(F.lit, weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", F.row_number().over(order))
    sources = sources.withColumn("weight", F.element_at(given, (F.col("rank") - 1) % len(weights) + 1))
    sources = sources.withColumn("limit", F.col("source_size") * most_repeats)
    before = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    capped, used = F.coalesce(F.sum("limit").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select(
        "source", "rank", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def chosen(cuts: Column) -> Column:
    """Whether a document belongs to the part of its source that is taken once more."""
    return F.exists(cuts, lambda cut: (F.col("size") <= cut["room"]) & (F.col("place") <= cut["until"]))


def partial_cuts(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with ``full`` passes and the ``cuts`` that choose the documents of the part beyond them.

    A cut takes documents in their random order, of those that fit into the room
    that is left, up to the place where the next would overfill it. Further
    rounds fill what is then left with smaller documents. Sums by bin find the
    bin where a source is full; only that bin's documents are put in order.
    """
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = sources.withColumn("full", full.cast("int")).withColumn("room", F.col("target") - F.col("full") * F.col("source_size"))
    state = kept(state.withColumn("cuts", F.array().cast("array<struct<room:double,until:bigint>>")))
    for _ in range(ROUNDS):
        own = state.select(F.col("source").alias("of"), "room", "cuts")
        open_rows = (
            sizes.join(broadcast_if_small(own), F.col("source").eqNullSafe(F.col("of")))
            .filter((F.col("size") > 0) & (F.col("size") <= F.col("room")) & ~chosen(F.col("cuts")))
            .select("source", "place", "size", "room", F.shiftright("place", PLACE_BITS - BIN_BITS).alias("bin"))
        )
        running = Window.partitionBy("source").orderBy("bin")
        bins = open_rows.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        bins = bins.withColumn("before", F.sum("words").over(running) - F.col("words"))
        last = bins.filter(F.col("before") <= F.col("room")).groupBy("source").agg(F.max(F.struct("bin", "before")).alias("last"))
        last = last.select(F.col("source").alias("of"), F.col("last.bin").alias("last_bin"), "last.before")
        inside = open_rows.join(broadcast_if_small(kept(last)), F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
        taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
        # Before the bin's first document that does not fit, all earlier bins are taken.
        start = F.shiftleft(F.col("last_bin"), PLACE_BITS - BIN_BITS) - 1
        cut = (
            inside.withColumn("taken", taken).withColumn("fits", F.col("taken") <= F.col("room"))
            .groupBy(F.col("source").alias("of"))
            .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("at"), F.max(F.when(F.col("fits"), F.col("taken"))).alias("taken"),
                 F.first(start).alias("start"), F.first("before").alias("before"))
            .select("of", F.coalesce("at", "start").alias("until"), F.coalesce("taken", "before").alias("taken"))
        )
        found = F.array(F.struct("room", "until"))
        state = state.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").withColumns({
            "cuts": F.when(F.col("until").isNull(), F.col("cuts")).otherwise(F.concat("cuts", found)),
            "room": F.col("room") - F.coalesce("taken", F.lit(0)),
        })
        state = kept(state.drop("of", "until", "taken"))
    return state


def hypergeometric(marked: Column, others: Column, draws: Column, chance: Column) -> Column:
    """How many of ``marked`` items are among ``draws`` from them and ``others``, by inverting the distribution at ``chance``.

    Sums run over eight standard deviations around the mean, and a little more.
    """
    total = (marked + others).cast("double")
    share = marked / F.greatest(total, F.lit(1.0))
    reach = F.ceil(8 * F.sqrt(draws * share * (1 - share)) + 8)
    low = F.greatest(F.lit(0).cast("long"), draws - others, F.floor(draws * share) - reach)
    high = F.least(draws, marked, F.floor(draws * share) + reach)

    def next_odds(odds: Column, k: Column) -> Column:
        ratio = (marked - k + 1) * (draws - k + 1).cast("double") / (k * (others - draws + k).cast("double"))
        return F.when(k == low, 1.0).otherwise(odds * ratio)

    start = F.struct(F.lit(0.0).alias("odds"), F.lit(0.0).alias("sum"))

    def add(acc: Column, k: Column) -> Column:
        odds = next_odds(acc["odds"], k)
        return F.struct(odds.alias("odds"), (acc["sum"] + odds).alias("sum"))

    whole = F.aggregate(F.sequence(low, high), start, add, lambda acc: acc["sum"])

    def pick(limit: Column) -> Column:
        first = F.struct(F.lit(0.0).alias("odds"), F.lit(0.0).alias("sum"), low.alias("k"))

        def step(acc: Column, k: Column) -> Column:
            odds = next_odds(acc["odds"], k)
            return F.struct(odds.alias("odds"), (acc["sum"] + odds).alias("sum"), F.when(acc["sum"] < limit, k).otherwise(acc["k"]).alias("k"))

        return F.aggregate(F.sequence(low, high), first, step, lambda acc: acc["k"])

    return F.transform(F.array(whole * chance), pick)[0]


def deal_blocks(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Shard of every block: ``(rank, block, shard)`` for ``quotas(rank, blocks)`` and 2**``depth`` shards.

    A tree halves the shards. At each node the blocks of every source are split
    as if half of the node's blocks were drawn at random, so that a shard's
    mixture is that of a global shuffle, while each source's quota stays exact.
    Each shard then takes the next run of every source's blocks.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("rank", "blocks"))).alias("quota")).select(F.lit(0).cast("long").alias("node"), "quota")
    for level in range(depth):
        # Sources are drawn one after another, each from the blocks that remain.
        every = F.aggregate("quota", F.lit(0).cast("long"), lambda total, q: total + q["blocks"])
        half = F.floor((every + F.pmod(F.xxhash64("node", F.lit(level), F.lit(seed)), F.lit(2))) / 2)
        begin = F.struct(every.alias("rest"), half.alias("draws"), F.array().cast("array<bigint>").alias("left"))

        def draw(acc: Column, q: Column) -> Column:
            key = F.xxhash64("node", q["rank"], F.lit(level), F.lit(seed), F.lit("draw"))
            chance = F.shiftrightunsigned(key, 11) / float(1 << 53)
            others = acc["rest"] - q["blocks"]
            took = hypergeometric(q["blocks"], others, acc["draws"], chance)
            return F.transform(F.array(took), lambda n: F.struct(
                others.alias("rest"), (acc["draws"] - n).alias("draws"), F.concat(acc["left"], F.array(n)).alias("left")))[0]

        nodes = kept(nodes.withColumn("left", F.aggregate("quota", begin, draw, lambda acc: acc["left"])))
        first = F.zip_with("quota", "left", lambda q, n: F.struct(q["rank"].alias("rank"), n.alias("blocks")))
        second = F.zip_with("quota", "left", lambda q, n: F.struct(q["rank"].alias("rank"), (q["blocks"] - n).alias("blocks")))
        halves = F.array(F.struct((F.col("node") * 2).alias("node"), first.alias("quota")), F.struct((F.col("node") * 2 + 1).alias("node"), second.alias("quota")))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.node", "half.quota")
    parts = nodes.select(F.col("node").alias("shard"), F.explode("quota").alias("q")).select("shard", "q.rank", "q.blocks")
    until = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard"))
    parts = parts.withColumn("until", until).filter("blocks > 0")
    return parts.select("rank", F.explode(F.sequence(F.col("until") - F.col("blocks"), F.col("until") - 1)).alias("block"), "shard")


def mixture(
    docs: DataFrame, weights: list[int], most_repeats: int = 3, shard_words: int = 4_000_000, seed: int = 11
) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` of the
    source, ``taken`` words (repeats counted), the ``shards`` that the copies go
    to, and the document's ``place``. Documents are taken whole, ``most_repeats``
    times at most. See ``source_targets`` for the targets. Null texts have no
    words; documents without words are not taken. Rows that repeat an id and a
    text are treated alike.
    """
    sizes = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place_of(seed).alias("place")))
    sources = partial_cuts(sizes, kept(source_targets(sizes, weights, most_repeats)))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    depth = max(0, ceil(log2(words / shard_words))) if words else 0

    # A source's pass is cut into blocks by place; later passes follow as further blocks.
    per_pass = F.ceil(F.col("source_size") * float(BLOCKS_PER_SHARD * 2**depth) / max(words, 1))
    sources = kept(sources.select("source", "rank", "source_size", "target", "full", "cuts", F.greatest(per_pass, F.lit(1)).alias("per_pass")))
    copies = F.when(F.col("size") > 0, F.col("full") + chosen(F.col("cuts")).cast("int")).otherwise(0)
    rows = sizes.join(broadcast_if_small(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    rows = rows.select("doc_id", "place", "rank", "size", "source_size", "target", "per_pass", copies.alias("copies"))
    block = F.floor(F.col("place") / float(1 << PLACE_BITS) * F.col("per_pass"))
    drawn = (
        rows.filter("copies > 0").dropDuplicates(["doc_id", "place"])
        .select("doc_id", "place", "rank", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), block.alias("block"), "per_pass")
        .select("doc_id", "place", "rank", (F.col("block") + F.col("copy") * F.col("per_pass")).alias("block"))
    )
    # Blocks are numbered without gaps, so that a quota counts those that hold documents.
    number = F.row_number().over(Window.partitionBy("rank").orderBy("block")) - 1
    filled = kept(drawn.select("rank", "block").distinct().withColumn("number", number.cast("long")))
    dealt = deal_blocks(filled.groupBy("rank").agg(F.count("*").alias("blocks")), depth, seed)
    dealt = filled.join(dealt.withColumnRenamed("block", "number"), ["rank", "number"]).select("rank", "block", "shard")
    shards = drawn.join(dealt, ["rank", "block"]).groupBy(F.col("doc_id").alias("id"), F.col("place").alias("at")).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    found = rows.join(shards, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("at")), "left")
    found = found.withColumn("shards", F.coalesce("shards", F.array().cast("array<bigint>")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards", "place")


def mix_documents(docs: DataFrame, weights: list[int], most_repeats: int = 3, shard_words: int = 4_000_000, seed: int = 11) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as the mix takes them, shard by shard and shuffled within each."""
    plan = mixture(docs, weights, most_repeats, shard_words, seed).filter("taken > 0").dropDuplicates(["doc_id", "place"])
    plan = plan.select(F.col("doc_id").alias("id"), F.col("place").alias("at"), "shards")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", place_of(seed).alias("place"))
    taken = rows.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("at")))
    taken = taken.select("row", "place", F.posexplode("shards").alias("copy", "shard"))
    return taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "copy")).select("row.*")
