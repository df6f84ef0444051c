"""Shards cut along a Hilbert curve through several metadata columns.

Each column is quantised at its own quantiles, so a document falls into a cell of a small grid.
The curve visits the cells so that neighbours on it are neighbours in every column; cutting it
into runs of equal length gives shards with a narrow range in all columns at once, and a reader
that filters on any of them skips most files.

The position of a document on the curve is exact although no task sorts the whole table: cells
are counted first, large ones are divided into slices by a hash of the id, and only the bounded
list of slices is summed up in order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from homesift.llm.columns import field, read_documents, without
from homesift.sources.tables import materialize

SLICES = 1024  # a slice holds at most about this share of the rows
PREFIX_BYTES = 6  # an exact whole number in a double
RESULTS = ["curve_index", "shard", "slot"]


def _as_number(column: Column, skip: int) -> Column:
    """Text as a number in the same order, from the bytes that follow a shared beginning."""
    shown = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), skip + 1, PREFIX_BYTES)), 2 * PREFIX_BYTES, "0")
    return F.conv(shown, 16, 10).cast("double")


def _numbers(docs: DataFrame, dims: list[str]) -> list[Column]:
    """Every dimension as a double. Texts between the least and the greatest share their beginning."""
    texts = [d for d in dims if not isinstance(docs.schema[d].dataType, NumericType)]
    skip = {}
    if texts:
        ends = docs.agg(*[f(field(d).cast("string")).alias(f"{k}{i}") for i, d in enumerate(texts)
                          for k, f in (("a", F.min), ("z", F.max))]).first()
        skip = {d: len(os.path.commonprefix([(ends[f"a{i}"] or "").encode(), (ends[f"z{i}"] or "").encode()]))
                for i, d in enumerate(texts)}
    return [_as_number(field(d).cast("string"), skip[d]) if d in skip else field(d).cast("double") for d in dims]


def hilbert_index(cell: Column, dims: int, bits: int) -> Column:
    """Place on the Hilbert curve of a cell, given as an array of ``dims`` whole numbers of ``bits`` bits.

    Per bit, from the highest: where an axis has the bit set, the first axis is reflected below
    it; elsewhere the two axes swap their lower bits. The Gray code of the result, bit by bit
    over the axes, is the index.
    """
    def turned(axes: Column, step: Column) -> Column:
        axis, low = step["axis"], step["bit"] - 1
        first, this = axes[0], F.get(axes, axis)
        swap = first.bitwiseXOR(this).bitwiseAND(low)
        is_set = this.bitwiseAND(step["bit"]) != 0
        return F.transform(axes, lambda v, i: F.when(
            is_set, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(
            F.when((i == 0) | (i == axis), v.bitwiseXOR(swap)).otherwise(v)))

    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(dims)])
    axes = F.aggregate(steps, cell, turned) if bits > 1 else cell
    in_order = F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis"))
                         for b in range(bits - 1, -1, -1) for i in range(dims)])
    # The bits of all axes, highest first; a prefix parity turns the Gray code into a number.
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("parity"), axes.alias("axes"))

    def appended(acc: Column, step: Column) -> Column:
        bit = F.get(acc["axes"], step["axis"]).bitwiseAND(F.pow(F.lit(2), step["bit"]).cast("int")) != 0
        parity = acc["parity"].bitwiseXOR(bit.cast("int"))
        return F.struct((acc["index"] * 2 + parity).alias("index"), parity.alias("parity"), acc["axes"].alias("axes"))

    return F.aggregate(in_order, start, appended)["index"]


def assign_shards(docs: DataFrame, dims: list[str], n_shards: int, id_col: str = "doc_id", bits: int = 4) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, 2 ... in a shard).

    The shards' row counts differ by one at most. Null values count as the lowest of their
    column. Rows of one cell lie in the order of a hash of the id, then the id, then the other
    columns, so reruns agree; rows repeated in full take neighbouring slots. An empty table
    stays empty. Columns named like a result are replaced. The grid has 2 ** (bits * len(dims))
    cells, 2 ** 16 at most, which bounds the tables that are broadcast.
    """
    if bits * len(dims) > 16:
        raise ValueError("the grid is limited to 2 ** 16 cells")
    hashable = [field(c) for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()]
    rows = docs.select(F.struct(*without(docs, RESULTS)).alias("row"), F.xxhash64(field(id_col)).alias("spread"),
                       field(id_col).alias("id"), F.xxhash64(*hashable).alias("rest"),
                       *[v.alias(f"d{i}") for i, v in enumerate(_numbers(docs, dims))])
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = rows.agg(F.count(F.lit(1)).alias("n"),
                     *[F.percentile_approx(f"d{i}", shares, 10_000).alias(f"c{i}") for i in range(len(dims))]).first()
    total = max(found["n"], 1)
    code = F.lit(0)
    for i in range(len(dims)):
        # The place of a value among the sorted cuts is the number of cuts below it, plus one.
        cuts = F.array_append(F.lit(found[f"c{i}"] or [0.0]), F.col(f"d{i}"))
        level = F.array_position(F.array_sort(cuts), F.col(f"d{i}")).cast("int") - 1
        code = code + F.coalesce(level, F.lit(0)) * (1 << bits * i)
    rows = rows.select("row", "spread", "id", "rest", code.alias("code"))

    axes = F.array(*[F.shiftright("code", bits * i).bitwiseAND((1 << bits) - 1) for i in range(len(dims))])
    cells = materialize(rows.groupBy("code").agg(F.count("*").alias("n")).select(
        "code", hilbert_index(axes, len(dims), bits).alias("curve_index"),
        F.ceil(F.col("n") / max(1, total // SLICES)).alias("n_slices")))
    rows = rows.join(F.broadcast(cells), "code").withColumn("slice", F.pmod("spread", "n_slices"))
    earlier = Window.orderBy("curve_index", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("curve_index", "slice").agg(F.count("*").alias("n")).select(
        "curve_index", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    in_slice = Window.partitionBy("curve_index", "slice").orderBy("spread", "id", "rest")
    placed = rows.join(F.broadcast(starts), ["curve_index", "slice"]).withColumn(
        "place", F.col("start") + F.row_number().over(in_slice) - 1).withColumn(
        "shard", F.expr(f"place * {n_shards} div {total}"))
    return placed.select("row.*", "curve_index", F.col("shard").cast("int").alias("shard"),
                         F.expr(f"place - (shard * {total} + {n_shards - 1}) div {n_shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder, rows in the order of their slots."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of equal row count, close in source, language and length."""
    docs = read_documents(spark, source_dir)
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"))
    return assign_shards(narrow, ["source", "lang", "n_chars"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")
