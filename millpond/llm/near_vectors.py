"""Near-duplicate vectors of equal label: block distances propose pairs, exact cosines decide.

For unit vectors a cosine of at least ``c`` means a squared distance of at most
``2 - 2c``.  After a rotation that spreads the difference over all coordinates,
the coordinates are cut into blocks; a pair that is near as a whole must be near
in at least one block, within that block's share of the squared distance.  Each
block is cheap to compare, and few unrelated pairs pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.operators.components import connected_components
from millpond.session import cut_lineage

BLOCK_COORDINATES = 16
TILE = 1024  # vectors of one label compared at a time

LINK_SCHEMA = "vec_id long, links long, root long"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def near_pairs(one: np.ndarray, other: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``one`` and ``other`` have at least this cosine, as a matrix."""
    one, other = (rows / np.linalg.norm(rows, axis=1)[:, None] for rows in (one, other))
    turn = rotation(one.shape[1])
    turned_one, turned_other = one @ turn, other @ turn
    n_blocks = -(-one.shape[1] // BLOCK_COORDINATES)
    budget = (2 - 2 * cosine) / n_blocks + 1e-9
    candidates = np.zeros((len(one), len(other)), bool)
    for at in range(0, one.shape[1], BLOCK_COORDINATES):
        a, b = (rows[:, at:at + BLOCK_COORDINATES] for rows in (turned_one, turned_other))
        # |a - b|^2 <= budget, without building the distances
        candidates |= a @ b.T >= ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - budget) / 2
    rows, columns = np.nonzero(candidates)
    for at in range(0, len(rows), 100_000):
        part = slice(at, at + 100_000)
        exact = np.einsum("ij,ij->i", one[rows[part]], other[columns[part]])
        candidates[rows[part], columns[part]] = exact >= cosine
    return candidates


def _compare_tiles(table: pa.Table, cosine: float) -> pa.Table:
    """Links of one pair of tiles: for each vector how many copies it links with, and a root that links reach."""
    ids, copies, tiles = (table.column(name).to_numpy() for name in ("vec_id", "copies", "own"))
    vectors = np.stack(table.column("embedding").to_numpy()).astype(np.float64)
    first = tiles == tiles.min()
    if first.all():
        near = near_pairs(vectors, vectors, cosine)
        np.fill_diagonal(near, False)
        own_tile = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        if not own_tile:  # the other tile is empty
            near[:] = False
    else:
        near = np.zeros((len(ids), len(ids)), bool)
        near[np.ix_(first, ~first)] = near_pairs(vectors[first], vectors[~first], cosine)
        near |= near.T
    root = ids.copy()
    one, other = np.nonzero(near)
    while len(one):
        before = root.copy()
        np.minimum.at(root, one, root[other])
        if (root == before).all():
            break
    links = near @ copies
    linked = links > 0
    return pa.table({"vec_id": ids[linked], "links": links[linked], "root": root[linked]})


def link_near_vectors(vectors: DataFrame, *, cosine: float = 0.93) -> DataFrame:
    """Group vectors of equal label with a cosine of at least ``cosine``.

    Takes ``vec_id, embedding, label``; returns ``vec_id, n_links, component_id,
    kept``: the number of other vectors linked directly, the smallest id that
    links reach, and whether that is the vector itself.

    Equal vectors of a label count as one with several copies.  The others are
    dealt out into tiles; each pair of tiles is compared at once and yields a row
    per linked vector, never per pair.  Work grows with the square of a label's
    *different* vectors.

    Vectors without label, NULL or zero vectors, and vectors with a NULL or
    non-finite component link with nothing; nor do vectors of different length.
    Repeated rows are copies; other columns are ignored; an empty table gives no rows.
    """
    values = F.col("embedding").cast("array<double>")
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", values.alias("embedding"))
    classes = cut_lineage(rows.where(real).groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "different_vectors")
    group = ["label", "size"]
    sized = classes.select("label", F.size("embedding").alias("size"), F.col("first_id").alias("vec_id"), "copies", "embedding")
    tiles = sized.groupBy(*group).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = sized.join(tiles, group) \
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")) \
        .select(*group, "i", "j", "own", "vec_id", "copies", "embedding")
    links = cut_lineage(dealt.groupBy(*group, "i", "j")
                        .applyInArrow(lambda table: _compare_tiles(table, cosine), LINK_SCHEMA), "vector_links")
    components = connected_components(links.where("root < vec_id").select(F.col("root").alias("low"), F.col("vec_id").alias("high")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = classes.select("label", "embedding", "copies", F.col("first_id").alias("vec_id")) \
        .join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left") \
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
