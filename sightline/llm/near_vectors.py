"""Near-duplicate embeddings: spherical k-means cells, and cosines within them.

Vectors are only compared under the same label.  Equal vectors are counted and
go on as one.  A label, and then each cell, that holds more than ``CELL``
vectors is divided by spherical k-means, fitted on a bounded sample.  A vector
belongs to the cell of its nearest centre and also visits each cell of a lower
number whose border is near; two near vectors that a border divides therefore
meet once, in the lower cell.  What is left in a cell is compared in blocks, a
matrix product each, which return counts and connecting links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.components import smallest_member
from sightline.llm.tables import stored

#: Vectors of a cell that is compared without dividing it further, and of a block of one that can't be divided.
CELL, BLOCK = 512, 2048
#: Centres of one division, and vectors of the sample that they are fitted on, about.
CENTRES, SAMPLE = 32, 8192
#: Divisions of a cell within a cell.
LEVELS = 12
_ROUNDS = 8


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors (all of one length) as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_centres(units: np.ndarray, k: int) -> np.ndarray:
    """k-means by cosine: centres of length 1."""
    centres = units[np.random.default_rng(len(units)).permutation(len(units))[:k]]
    for _ in range(_ROUNDS):
        home = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def cells_of(units: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which lower cells it visits: those whose border is at most ``reach`` away."""
    near = units @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    visits = (near.max(axis=1, keepdims=True) - near) / apart[home] <= reach + 1e-9
    return home, visits & (np.arange(len(centres)) < home[:, None])


def _fitted(reach: float, cell: int):
    """Centres of a cell, or none where dividing it would not halve the comparisons."""

    def run(sample: pa.Table) -> pa.Table:
        units = unit_vectors(sample.column("embedding"))
        k = min(CENTRES, -(-sample.column("n")[0].as_py() // cell), len(units))
        centres = spherical_centres(units, k)
        home, visits = cells_of(units, centres, reach)
        own, guests = np.bincount(home, minlength=k), visits.sum(axis=0)
        if (own * (own / 2 + guests)).sum() > len(units) ** 2 / 4:
            centres = centres[:0]
        return pa.table({"cell": sample.column("cell")[:1], "centres": pa.array([centres.ravel()], pa.list_(pa.float64()))})

    return run


def _dealt(reach: float, level: int):
    """Send the rows of a part of a cell to their own new cell and to those that they visit."""

    def run(rows: pa.Table, fit: pa.Table) -> pa.Table:
        if not len(rows) or not len(fit) or not len(fit.column("centres")[0]):
            return rows.drop_columns(["part"]).append_column("whole", pa.array(np.ones(len(rows), bool)))
        units = unit_vectors(rows.column("embedding"))
        centres = np.array(fit.column("centres")[0].as_py()).reshape(-1, units.shape[1])
        home, visits = cells_of(units, centres, reach)
        guest, to = np.nonzero(visits)
        take = np.concatenate([np.arange(len(rows)), guest])
        rows = rows.drop_columns(["part"]).take(pa.array(take))
        child = np.concatenate([home, to])
        visited = rows.column("visits").to_numpy() | np.where(np.arange(len(take)) < len(home), 0, 1 << level)
        names = [f"{cell}/{c}" for cell, c in zip(rows.column("cell").to_pylist(), child)]
        rows = rows.set_column(rows.column_names.index("cell"), "cell", pa.array(names))
        rows = rows.set_column(rows.column_names.index("visits"), "visits", pa.array(visited))
        return rows.append_column("whole", pa.array(np.zeros(len(take), bool)))

    return run


def _in_cells(rows: DataFrame, reach: float, cell: int) -> DataFrame:
    """Divide the cells of the rows until they are small, or dividing them doesn't help."""
    done = None
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    for level in range(LEVELS):
        sizes = stored(rows.groupBy("cell").agg(F.count("*").alias("n")), "cell-sizes")
        large = sizes.where(F.col("n") > cell)
        if large.isEmpty():
            break
        rows = rows.join(sizes, "cell")
        small = rows.where(F.col("n") <= cell).drop("n")
        done = small if done is None else done.unionByName(small)
        rows = rows.where(F.col("n") > cell)
        sample = rows.where(F.pmod(F.xxhash64("id", F.lit(level)), F.ceil(F.col("n") / SAMPLE)) == 0).select("cell", "n", "embedding")
        fits = stored(sample.groupBy("cell").applyInArrow(_fitted(reach, cell), "cell string, centres array<double>"), "centres")
        # A large cell is dealt in parts, each with its own copy of the centres.
        parts = F.ceil(F.col("n") / SAMPLE)
        dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts)).drop("n")
        copies = fits.join(large, "cell").select("cell", "centres", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
        divided = stored(dealt.groupBy("cell", "part").cogroup(copies.groupBy("cell", "part"))
                         .applyInArrow(_dealt(reach, level), f"{kinds}, whole boolean"), "cells")
        done = done.unionByName(divided.where("whole").drop("whole"))
        rows = divided.where("not whole").drop("whole")
    return rows if done is None else done.unionByName(rows)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of 0 to n - 1 is connected with by the links (a, b)."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _linked(similarity: float):
    """For each vector of a block pair with links there: how many vectors it is linked with, and one it is connected with."""

    def run(block: pa.Table) -> pa.Table:
        ids, copies, visits, part = (block.column(c).to_numpy() for c in ("id", "copies", "visits", "part"))
        units = unit_vectors(block.column("embedding"))
        low = np.flatnonzero(part == part.min())
        high = low if block.column("low")[0] == block.column("high")[0] else np.flatnonzero(part != part.min())
        near = (units[low] @ units[high].T >= similarity) & ((visits[low, None] & visits[high]) == 0)
        if high is low:
            np.fill_diagonal(near, False)
        links = np.zeros(len(ids), np.int64)
        links[low] += near @ copies[high]
        if high is not low and len(high):
            links[high] += near.T @ copies[low]
        a, b = np.nonzero(near)
        root = _joined(len(ids), low[a], high[b])
        some = links > 0
        return pa.table({"id": ids[some], "n": links[some], "to": ids[root[some]]})

    return run


def _block_pairs(rows: DataFrame, block: int) -> DataFrame:
    """The rows of each cell for each pair (low, high) of its parts."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("parts"), F.count("*").alias("n")).where("n > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (rows.join(sizes.drop("n"), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", other)
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))


def near_vector_groups(vectors: DataFrame, similarity: float = 0.98, reach: float = 0.5, cell: int = CELL,
                       block: int = BLOCK) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id and kept.

    Two vectors are linked when they have the same label and a cosine of at
    least ``similarity``, in double precision.  n_links counts the vectors that
    a vector is linked with, component_id is the smallest id it is connected
    with, and kept marks the row that stands for its group.

    ``reach`` is how far behind a border a vector is still compared, as a part
    of the largest distance that two linked vectors can have.  At 1 no link can
    be lost.  The default loses one only where more than half of that distance
    lies along the one line between two centres, which vectors of many
    dimensions hardly ever do, and it copies far fewer vectors.

    A vector that is null or zero, holds a null or non-finite value, or lacks a
    label or an id has no links.  Vectors of different lengths aren't linked.
    Rows that share an id share their links.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    value = lambda x: F.abs(x.cast("double"))
    sound = (F.forall("embedding", lambda x: x.isNotNull() & (value(x) < float("inf"))) & F.exists("embedding", lambda x: value(x) > 0)
             & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    one = stored(rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    start = one.select(F.concat_ws(":", "label", F.size("embedding")).alias("cell"), F.lit(0).cast("long").alias("visits"), "id", "copies", "embedding")
    widest = float(np.sqrt(2 - 2 * similarity))
    pairs = _block_pairs(_in_cells(start, reach * widest, cell), block)
    found = stored(pairs.groupBy("cell", "low", "high").applyInArrow(_linked(similarity), "id long, n long, to long"), "vector-links")
    classes = smallest_member(found.select(F.col("id").alias("a"), F.col("to").alias("b"))).toDF("id", "root")
    own = one.groupBy("id").agg(F.sum(F.col("copies") - 1).alias("own"))
    groups = (own.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(classes, "id", "left")
              .select("id", (F.col("own") + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("root", "id").alias("root")))
    firsts = one.where("copies > 1").select("label", "embedding", "id")
    copied = rows.where(sound).join(firsts, ["label", "embedding"]).where("vec_id <> id").select("vec_id", "id")
    known = groups.select(F.col("id").alias("vec_id"), "n", "root").unionByName(copied.join(groups, "id").select("vec_id", "n", "root"))
    known = known.groupBy("vec_id").agg(F.max("n").alias("n"), F.min("root").alias("root"))
    component = F.coalesce("root", "vec_id")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vector_groups_report(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``embeddings``."""
    return near_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
