"""Mixing sources to target weights, in exact blocks of words, with DataFrame operations only.

The documents of a source are put in a keyed random order and read as one long line of words, which is
cut into blocks. A source's target fixes how many blocks the mix takes; a target above the source's
size starts the line again. Which output shard gets how many blocks of each source is decided by a
splitting tree: every node divides its shards into two halves, and its blocks between them by draws from
the multivariate hypergeometric distribution, as if all blocks had been shuffled together. Only counts
pass through the tree, so it stays small however large the corpus is. The shards then draw disjoint
blocks of each source in permuted order, and rows carry a random ``turn`` that shuffles each shard.
"""

from __future__ import annotations

from math import ceil, log2, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

_SPACE = r"[ \t-\r]"
_STEPS = (99_999_989, 99_999_971)  # primes; steps of a length that does not divide a number of blocks visit each once


def word_count(text: Column) -> Column:
    """Number of words between ASCII whitespace; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, f"{_SPACE}+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has ``source`` and ``source_size``. The ``weights`` repeat over the sources in code point
    order, NULL last. Together the targets make ``share`` times all words; none is above ``most`` times
    its source, and what such sources cannot take goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.withColumn("number", number).withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
    # Sources reach their limit in the order of limit per weight. The level of the others is the
    # largest of the levels that result from filling the first sources, one after the other.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    before = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    remaining = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(Window.partitionBy())
    leveled = listed.withColumn("level", (whole * share - before * most) / remaining)
    target = F.least(F.col("source_size") * most, F.col("weight") * F.max("level").over(Window.partitionBy()))
    return leveled.select("source", "number", "source_size", target.cast("double").alias("target"))


def _log_factorial(n: str) -> str:
    """SQL for ln(n!), by Stirling's series from n + 8 on."""
    z = f"(({n}) + 8.0D)"
    below = " + ".join(f"ln(({n}) + {i}.0D)" for i in range(1, 8))
    return f"(({z} - 0.5D) * ln({z}) - {z} + 0.9189385332046727D + 1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) - ({below}))"


def _hypergeometric(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for how many of ``marked`` among ``total`` blocks are in a random draw of ``drawn``.

    Inverts the distribution at ``uniform``, summing it over the mean plus and minus ten deviations;
    what lies outside has a probability below 1e-20.
    """
    mean = f"({drawn} * ({marked} / greatest({total}, 1)))"
    spread = f"(10 * sqrt({mean} * (1 - {marked} / greatest({total}, 1))) + 10)"
    low = f"cast(greatest(0, {drawn} - ({total} - {marked}), floor({mean} - {spread})) as bigint)"
    high = f"cast(least({marked}, {drawn}, ceil({mean} + {spread})) as bigint)"
    weight = lambda x: "-(" + " + ".join(
        _log_factorial(n) for n in (x, f"{marked} - {x}", f"{drawn} - {x}", f"{total} - {marked} - {drawn} + {x}")
    ) + ")"
    chances = f"transform(sequence({low}, {high}), x -> {weight('x')})"
    scaled = f"transform(array({chances}), c -> transform(c, w -> exp(w - array_max(c))))[0]"
    summed = "aggregate(p, 0.0D, (a, w) -> a + w)"
    passed = f"aggregate(p, named_struct('sum', 0.0D, 'count', 0L), (a, w) -> named_struct('sum', a.sum + w, 'count', a.count + if(a.sum + w < {uniform} * {summed}, 1L, 0L))).count"
    return f"least({high}, {low} + transform(array({scaled}), p -> {passed})[0])"


def shard_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide the blocks of all sources among shards of equal size.

    ``blocks`` has ``number`` (of the source, from 0) and ``blocks``. Returns ``shard``, ``number`` and
    ``blocks``; the counts add up exactly by source, and by shard to within one block.
    """
    listed = F.transform(F.array_sort(F.collect_list(F.struct("number", "blocks"))), lambda s: s["blocks"])
    whole = "aggregate(quotas, 0L, (a, q) -> a + q)"
    nodes = blocks.agg(listed.alias("quotas")).select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("last"), "quotas", F.expr(whole).alias("whole"))
    nodes = nodes.withColumn("held", F.col("whole"))
    uniform = f"(pmod(xxhash64({seed}, first, last, size(node.left)), 9007199254740992) / 9007199254740992.0D)"
    draw = _hypergeometric("node.total", "q", "node.room", uniform)
    step = f"transform(array({draw}), d -> named_struct('total', node.total - q, 'room', node.room - d, 'left', concat(node.left, array(d))))[0]"
    edge = lambda shard: f"cast(floor({shard} * cast(whole as decimal(20,0)) / {shards}) as bigint)"
    split = f"""if(last - first = 1, cast(null as array<bigint>),
        aggregate(quotas, named_struct('total', held, 'room', {edge('middle')} - {edge('first')}, 'left', cast(array() as array<bigint>)), (node, q) -> {step}).left)"""
    halves = """if(left is null, array(named_struct('first', first, 'last', last, 'quotas', quotas)),
        array(named_struct('first', first, 'last', middle, 'quotas', left),
              named_struct('first', middle, 'last', last, 'quotas', zip_with(quotas, left, (q, l) -> q - l))))"""
    for level in range(ceil(log2(shards))):
        if level % 5 == 4:
            nodes = nodes.repartition("first")
        nodes = nodes.withColumn("middle", F.expr("(first + last + 1) div 2")).withColumn("left", F.expr(split))
        nodes = nodes.select("whole", F.inline(F.expr(halves))).withColumn("held", F.expr(whole))
    return nodes.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("number", "blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 512,
    shard_words: int = 1 << 24,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix: all documents with their sizes and targets, and the passages that the mix takes.

    The first table has the id, ``print`` (a hash of the text), ``source``, ``size``, ``source_size`` and
    ``target``. The second has a row for each passage: id, ``print``, ``shard``, ``turn``, ``first_word`` (from 0) and
    ``words``. A document at the edge of a block is divided between two passages. Each source gives its
    target, rounded down, and no document more than ``most`` (at most 2) times its words, rounded up.
    NULL and blank texts have no words and are never taken; a NULL source is a source of its own; rows
    that repeat an id, source and text count once. The same ``seed`` gives the same mix.
    """
    text = F.col(text_column)
    sized = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("print"),
            F.col(source_column).cast("string").alias("source"),
            word_count(text).alias("size"),
        ).distinct()
    )
    # With about as many buckets as documents in each, both levels of the running sum stay short.
    buckets = max(1, ceil(sqrt(sized.count())))
    ordered = sized.withColumn("order", F.xxhash64(F.lit(seed), "id", "print")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = materialize(ordered.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = materialize(source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most))
    starts = (
        sums.withColumn("start", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
        .withColumnRenamed("source", "of")
        .withColumnRenamed("bucket", "in")
        .drop("words")
    )
    plan = targets.withColumn("taken", F.floor("target")).withColumn("blocks", F.ceil(F.col("taken") / block_words))
    total = plan.agg(F.sum("taken")).first()[0] or 0
    shards = max(1, ceil(total / shard_words))

    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "print")
    lined = (
        ordered.where("size > 0")
        .withColumn("offset", F.sum("size").over(inside) - F.col("size"))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .drop("of", "in")
    )
    told = plan.select(F.col("source").alias("of"), "number", "source_size", "taken", "blocks")
    lined = lined.join(told, F.col("source").eqNullSafe(F.col("of"))).withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    begin = F.col("pass") * F.col("source_size") + F.col("start") + F.col("offset")
    passages = (
        lined.withColumn("begin", begin)
        .withColumn("end", F.least(begin + F.col("size"), "taken"))
        .where("begin < end")
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
        .withColumn("from", F.greatest("begin", F.col("block") * block_words))
        .select("id", "print", "number", "block", F.col("blocks").alias("all"), (F.col("from") - F.col("begin")).alias("first_word"), (F.least("end", (F.col("block") + 1) * block_words) - F.col("from")).alias("words"))
    )
    quotas = shard_quotas(plan.select("number", "blocks"), shards, seed)
    reached = Window.partitionBy("number").orderBy("shard")
    whole = F.sum("blocks").over(Window.partitionBy("number"))
    # Draws 0 to n - 1 of a source go to the shards in turn, as many as their quotas say. To find the shard of a draw
    # by equality, draws are also counted in cells of a mean quota, of which each shard touches a few.
    cell = lambda draw: F.expr(f"({draw}) div greatest(1, all div {shards})")
    drawn = bounded_broadcast(
        quotas.withColumn("until", F.sum("blocks").over(reached))
        .withColumn("all", whole)
        .where("blocks > 0")
        .withColumn("cell", F.explode(F.sequence(cell("until - blocks"), cell("until - 1"))))
        .select("number", "cell", "shard", (F.col("until") - F.col("blocks")).alias("since"), "until")
    )
    step = F.when(F.col("all") % _STEPS[0] != 0, _STEPS[0]).otherwise(_STEPS[1])
    passages = passages.withColumn("draw", (F.col("block") * step + seed) % F.col("all")).withColumn("cell", cell("draw"))
    of_shard = (passages["number"] == drawn["number"]) & (passages["cell"] == drawn["cell"]) & (F.col("draw") >= F.col("since")) & (F.col("draw") < F.col("until"))
    taken = passages.join(drawn, of_shard).select(
        F.col("id").alias(id_column), "print", "shard", F.xxhash64(F.lit(seed), passages["number"], "block").alias("turn"), "first_word", "words"
    )
    every = sized.join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
    return every.drop("of").withColumnRenamed("id", id_column), taken


def mixed_texts(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The passages of a mix with their text and all other columns of ``docs``.

    The texts of a document's passages joined in order give its text back, with all whitespace.
    Columns of ``docs`` named as those of the passages are replaced.
    """
    added = ["print", "shard", "turn", "first_word", "words"]
    kept = docs.drop(*added).withColumn("print", F.xxhash64(text_column)).withColumnRenamed(id_column, "_id")
    of_text = passages.groupBy(F.col(id_column).alias("_of"), F.col("print").alias("_print")).agg(F.collect_list(F.struct(*added[1:])).alias("_taken"))
    joined = kept.join(of_text, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("print") == F.col("_print")))
    parts = F.regexp_extract_all(F.col(text_column), F.lit(f"(?s)({_SPACE}*[^ \\t-\\r]+(?:{_SPACE}++\\z)?)"), F.lit(1))

    def cut(words: Column) -> Column:
        """All passages of a text that is split into ``words``."""
        whole = lambda p: (p["first_word"] == 0) & (p["words"] == F.size(words))
        some = lambda p: F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "")
        return F.transform("_taken", lambda p: F.struct(p.alias("p"), F.when(whole(p), F.col(text_column)).otherwise(some(p)).alias("text")))

    # Bound as the variable of a function, so that a text is split once and not for every passage.
    passages_of = F.transform(F.array(parts), cut)[0]
    each = joined.withColumn("_passage", F.explode(passages_of))
    given = {id_column: F.col("_id"), text_column: F.col("_passage.text")}
    return each.select(*[given.get(c, F.col(c)).alias(c) for c in docs.columns if c not in added], *[F.col(f"_passage.p.{c}") for c in added[1:]])


def write_shards(mixed: DataFrame, path: str) -> None:
    """Write every shard into its own folder, its rows shuffled by their turn."""
    mixed.repartition("shard").sortWithinPartitions("shard", "turn", "first_word").write.partitionBy("shard").parquet(path)
