"""Mix the documents of several sources so that each gives a set share of words.

A source's target is reached by repeating or leaving out whole documents: every
document of a source is due the same number of copies, target by size, and only
the fraction of that number is left to chance.  Fractions are rounded in pairs:
words move at random from one document to the other until one of them has a
whole number of copies.  The expected number of copies stays what it was, and
the words taken stay exactly on target as long as a fraction is left.

Each source is cut into hashed buckets that are rounded in parallel; each leaves
one fraction at most.  Those meet in ever fewer buckets until one per source is
left, which is rounded to the nearer side.  So a source misses its target by at
most half of one document, whatever its size.  Chance comes from hashes of the
documents' keys, so reruns agree on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_lakehouse.llm.columns import free_name, table, text_key
from incident_lakehouse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 20_000
BRANCHES = 1_000
#: Places of columns in the rows that are rounded: source, bucket, doc_id, text_key, words, part, chance.
WORDS, PART, CHANCE = 4, 5, 6


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target``: words wanted of each source.

    Sources take the weights in turn, in code-point order, a null source last.
    Together they give ``share`` times all words; one that would exceed ``most``
    times its own size stops there, and the others share what it leaves.  The
    windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    of = F.array(*[F.lit(float(w)) for w in weights])
    known = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.element_at(of, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))))
    # Sources that reach their limit first come first; each gets its part of what those before it leave.
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    everyone = Window.partitionBy()
    left = (F.sum("source_size").over(everyone) * F.lit(float(share))
            - F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = known.withColumn("limit", limit).withColumn("level", left / weight_left)
    # The level of the first source that stays below its limit holds for all after it.
    below = F.first(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")), ignorenulls=True)
    level = level.withColumn("final", below.over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return level.select("source", "source_size", F.coalesce(F.col("final") * F.col("weight"), "limit").alias("target"))


def _chance(*columns: str) -> Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("mix")), 11) / F.lit(float(1 << 53))


def _trade(a: list, b: list) -> None:
    """Move words between two fractions, the way that chance says, until one of them is 0 or 1."""
    to_a = min((1 - a[PART]) * a[WORDS], b[PART] * b[WORDS])
    to_b = min(a[PART] * a[WORDS], (1 - b[PART]) * b[WORDS])
    moved = to_a if b[CHANCE] * (to_a + to_b) < to_b else -to_b
    a[PART] += moved / a[WORDS]
    b[PART] -= moved / b[WORDS]
    for row in (a, b):  # what is left of a sum in floating point is no fraction
        if abs(row[PART] - round(row[PART])) < 1e-9:
            row[PART] = float(round(row[PART]))


def _paired(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round fractions pair by pair within each run of rows with the same source and bucket.

    One row is held at a time.  It trades with the next one; the one that is
    whole then is given out, the other one held.
    """
    held, schema = None, None
    for batch in rows:
        out, schema = [], batch.schema
        for new in map(list, zip(*(column.to_pylist() for column in batch.columns))):
            if held is None:
                held = new
                continue
            if held[:2] == new[:2]:
                _trade(held, new)
                if 0 < held[PART] < 1:
                    held, new = new, held
            out.append(held)
            held = new
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema.names)
    if held is not None:
        yield pa.record_batch([pa.array([c], t) for c, t in zip(held, schema.types)], schema.names)


def copies(sizes: DataFrame, **shares) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has one row per document: ``doc_id``, ``text_key``, ``source``,
    ``size``.  Rows that agree in the first three are decided together.  Returns
    these three with ``source_size``, ``target`` and ``copies``.
    """
    wanted = targets(sizes, **shares)
    items = sizes.groupBy("source", "doc_id", "text_key").agg(F.sum("size").alias("words"))
    same = items["source"].eqNullSafe(wanted["source"])
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    items = materialize(items.join(wanted, same).select(items["source"], "doc_id", "text_key", F.col("words").cast("double").alias("words"), "source_size", "target", due.alias("due")), "mix_items")
    buckets = -(-items.count() // BUCKET_ROWS)
    open_ = items.where((F.col("words") > 0) & (F.col("due") % 1 > 0)).select(
        "source", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(max(1, buckets))).alias("bucket"), "doc_id", "text_key", "words", (F.col("due") % 1).alias("part"), _chance("doc_id", "text_key").alias("chance"))
    whole = None
    while True:
        dealt = open_.repartition("source", "bucket").sortWithinPartitions("source", "bucket", "doc_id", "text_key")
        rounded = materialize(dealt.mapInArrow(_paired, open_.schema), "mix_rounds")
        done = rounded.where(~((F.col("part") > 0) & (F.col("part") < 1)))
        whole = done if whole is None else whole.unionByName(done)
        open_ = rounded.where((F.col("part") > 0) & (F.col("part") < 1))
        if buckets <= 1:
            break
        buckets = -(-buckets // BRANCHES)
        # New chances, or a document that won before would win again.
        open_ = open_.withColumn("bucket", F.floor(F.col("bucket") / BRANCHES)).withColumn("chance", _chance("doc_id", "text_key", "chance"))
    extra = whole.unionByName(open_).select("source", "doc_id", "text_key", F.round("part").cast("long").alias("extra"))
    mine, its = items.alias("mine"), extra.alias("its")
    same = [F.col(f"mine.{c}").eqNullSafe(F.col(f"its.{c}")) for c in ("source", "doc_id", "text_key")]
    taken = F.when(F.col("words") > 0, F.floor("due") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return mine.join(its, same, "left").select("mine.source", "mine.doc_id", "mine.text_key", "source_size", "target", taken.cast("long").alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``source`` and ``size`` (words; null: 0) of every document, stored once."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "source", size.alias("size")), "mix_sizes")


def mix(docs: DataFrame, **shares) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, its columns unchanged.

    Documents without words (null, empty or blank texts) add none and are left out.
    """
    key, count = free_name(docs, "text_key"), free_name(docs, "copies")
    rows, chosen = docs.withColumn(key, text_key(F.col("text"))), copies(document_sizes(docs), **shares)
    same = (rows["doc_id"].cast("long").eqNullSafe(chosen["doc_id"]) & rows["source"].eqNullSafe(chosen["source"]) & (rows[key] == chosen["text_key"]))
    joined = rows.join(chosen.select("doc_id", "source", "text_key", F.col("copies").alias(count)), same)
    return joined.where(F.col(count) > 0).select(*[rows[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))).alias(count)).drop(count)


def mixing_query(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document of the whole ``documents`` table."""
    sizes = document_sizes(table(spark, root, "documents"))
    sizes, chosen = sizes.alias("mine"), copies(sizes).alias("its")
    same = [F.col(f"mine.{c}").eqNullSafe(F.col(f"its.{c}")) for c in ("source", "doc_id", "text_key")]
    return sizes.join(chosen, same).select("mine.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
