"""Mixing sources to target weights, by a splitting tree over blocks of documents.

A source's documents are dealt to blocks, and its blocks put in a random order,
from which the mix takes as many words as the source's target says: once round
first, then a second time.  A tree then splits the number of blocks of every source
between the halves of the output, again and again down to single shards.  Each
split is a multivariate hypergeometric draw, as if all blocks had been shuffled
together and cut in the middle, so every block lands in exactly one shard and
the shards' mixtures differ as little as chance allows.  Within its shard, each document has a
random place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the input, and how often a document may be used.
SHARE, PASSES = 1.5, 2
BLOCK_DOCS, SHARD_WORDS = 1024, 20_000_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """How many words each source gives: columns ``source``, ``rank``, ``docs``, ``source_size`` and ``target``.

    Sources in code point order, null last, weigh 3, 1, 2 and so on.  What a
    source can't give, as no document may be used more than twice, goes to the
    others by weight.  Filling all sources to one level of words per unit of
    weight, up to what each can give, does just that; the right level is the highest
    that results from taking the sources with the least to give per weight as full.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    # One row per source from here on.
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = ranked.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") - 1) % len(WEIGHTS)))
    most = PASSES * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), "rank")
    full = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn("level", (SHARE * F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(most.cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "rank", "docs", "source_size", target.alias("target"))


def _left_half(quotas: Column, seed: Column) -> Column:
    """How many of each source's blocks go left when half of all blocks do: a multivariate hypergeometric draw.

    Goes through the blocks and sends each left with the share of places still free there.
    """
    counts = "struct<n:bigint,free:bigint,took:bigint>"

    def deal(seen: Column, quota: Column) -> Column:
        def one(state: Column, block: Column) -> Column:
            chance = F.pmod(F.xxhash64(seed, F.size(seen["out"]), block), F.lit(1 << 30)) / (1 << 30)
            left = (chance * state["n"] < state["free"]).cast("long")
            return F.struct((state["n"] - 1).alias("n"), (state["free"] - left).alias("free"), (state["took"] + left).alias("took"))

        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        end = F.aggregate(blocks, F.struct(seen["n"].alias("n"), seen["free"].alias("free"), F.lit(0).cast("long").alias("took")).cast(counts), one)
        return F.struct(end["n"].alias("n"), end["free"].alias("free"), F.array_append(seen["out"], end["took"]).alias("out"))

    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(total.alias("n"), F.floor(total / 2).alias("free"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(quotas, start, deal, lambda seen: seen["out"])


def split_blocks(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal block quotas (``rank``, ``blocks``) to 2**levels shards: ``rank``, ``shard``, ``blocks`` and ``first``.

    ``first`` is how many of the source's blocks go to earlier shards.
    """
    # One array entry per source.
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("rank", "blocks"))).alias("all"))
    nodes = nodes.select(F.lit(0).alias("shard"), F.col("all.rank").alias("ranks"), F.col("all.blocks").alias("quotas"))
    for level in range(levels):
        halved = nodes.withColumn("left", _left_half(F.col("quotas"), F.xxhash64(F.lit(seed), F.lit(level), "shard")))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        children = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), right.alias("quotas")),
        )
        nodes = halved.select("ranks", F.explode(children).alias("child")).select("child.shard", "ranks", "child.quotas")
    dealt = nodes.select("shard", F.explode(F.arrays_zip("ranks", "quotas")).alias("x")).select(F.col("x.ranks").alias("rank"), "shard", F.col("x.quotas").alias("blocks"))
    earlier = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))


def mixing_plan(docs: DataFrame, seed: int = 17) -> DataFrame:
    """What the mix takes of every document.

    Reads ``doc_id``, ``source`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``size`` (words of its text, 0 for null), ``source_size`` and
    ``target`` of its source, ``taken`` (words, repeats counted) and ``draws``:
    pass, shard and words of each use.  A source's taken words add up to its
    target, rounded down; the one document where a target ends is cut short.  Reruns agree.
    Documents without words are never drawn.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "mixing")
    targets = staged(source_targets(sizes), "mixing").withColumnRenamed("source", "of")
    cells = F.ceil(F.col("docs") / BLOCK_DOCS)
    dealt = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), cells))

    words = dealt.groupBy("rank", "cell").agg(F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    line = Window.partitionBy("rank").orderBy(F.xxhash64(F.lit(seed + 1), "rank", "cell"), "cell")
    words = words.withColumn("start", F.sum("words").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    used = words.select("*", F.explode(F.sequence(F.lit(1), F.lit(PASSES))).alias("pass"))
    used = used.withColumn("room", F.floor("target") - (F.col("pass") - 1) * F.col("source_size") - F.col("start")).where("room > 0 and words > 0")
    shuffled = Window.partitionBy("rank").orderBy(F.xxhash64(F.lit(seed + 2), "rank", "cell", "pass"), "cell", "pass")
    used = staged(used.select("rank", "cell", "pass", "room", "words", F.row_number().over(shuffled).alias("number")), "mixing")

    quotas = used.groupBy("rank").agg(F.count("*").alias("blocks"))
    total = used.agg(F.sum(F.least("room", "words"))).first()[0] or 0
    levels = max(2, (int(total) // SHARD_WORDS).bit_length())
    shards = split_blocks(quotas, levels, seed).where("blocks > 0")
    numbers = shards.select("rank", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("blocks"))).alias("number"))
    blocks = used.join(numbers, ["rank", "number"]).groupBy("rank", "cell").agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "room"))).alias("uses"))

    within = Window.partitionBy("rank", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.withColumn("before", before).join(blocks, ["rank", "cell"], "left")
    draws = F.transform("uses", lambda u: F.struct(u["pass"].alias("pass"), u["shard"].alias("shard"), F.greatest(F.lit(0), F.least("size", u["room"] - F.col("before"))).alias("words")))
    draws = F.coalesce(F.filter(draws, lambda d: d["words"] > 0), F.array().cast("array<struct<pass:int,shard:int,words:bigint>>"))
    planned = placed.select("doc_id", "size", "source_size", "target", draws.alias("draws"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: the documents' columns for every use, with ``mix_shard``, ``mix_place`` and ``mix_words``.

    A document that is used twice has two rows; where a target ends within a
    text, the text ends there.  ``mix_place`` orders a shard at random, and the
    output is sorted by both within its files.  Rows that share a doc_id are drawn together.
    """
    plan = mixing_plan(docs, seed).where("taken > 0").groupBy("doc_id").agg(F.first("size").alias("_size"), F.first("draws").alias("_draws"))
    used = docs.join(plan.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_draw", F.explode("_draws"))
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_draw.words").cast("int")), "")
    text = F.when(F.col("_draw.words") < F.col("_size"), cut).otherwise(F.col("text"))
    place = F.xxhash64(F.lit(seed + 4), "doc_id", "_draw.pass")
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if not c.startswith("mix_")]
    return used.select(*columns, F.col("_draw.shard").alias("mix_shard"), place.alias("mix_place"), F.col("_draw.words").alias("mix_words")).sortWithinPartitions("mix_shard", "mix_place")
