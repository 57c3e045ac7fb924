"""Link nearly parallel embeddings by lattice hashing.

Each table projects a vector at random into two 8-dimensional spaces and decodes
both images to points of the E8 lattice, whose cells are close to round. Vectors
that meet in a cell, or in the next nearest one, are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.components import connected_components
from tripkit.llm.hashing import mix
from tripkit.llm.seen import contains, seen_filter
from tripkit.llm.storage import stored

#: Vectors in a block of a cell that are compared with each other.
BLOCK_VECTORS = 2_000

#: Steps from a lattice point to its nearest neighbours: two entries of ±1, or all of ±1/2 with an even number of minus signs.
NEIGHBOURS = np.array(
    [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    + [[sign / 2 for sign in signs] for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    rounded = np.rint(points)
    rest = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Decode rows of eight numbers to the E8 lattice: whole or half-odd coordinates of even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_keys(vectors: np.ndarray, tables: int, scale: float, seed: int = 7) -> np.ndarray:
    """Three keys per table for each unit vector: its own cell, and the next nearest cell of either image."""
    keys = []
    for table in range(tables):
        draw = np.random.default_rng([seed, table, vectors.shape[1]])
        cells = []
        for _ in range(2):
            image = vectors @ (draw.standard_normal((vectors.shape[1], 8)) * scale)
            own = nearest_lattice_points(image)
            near = own + NEIGHBOURS[((image - own) @ NEIGHBOURS.T).argmax(axis=1)]
            factors = draw.integers(1, 1 << 62, 8, dtype=np.uint64) | np.uint64(1)
            cells.append([((2 * c).astype(np.int64).view(np.uint64) * factors).sum(axis=1) for c in (own, near)])
        (first, first_near), (second, second_near) = cells
        keys += [mix(mix(a + np.uint64(table)) ^ b) for a, b in ((first, second), (first_near, second), (first, second_near))]
    return np.stack(keys, axis=1)


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.array(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _share_a_key(keys: pa.ListArray) -> np.ndarray:
    """For each two of some lists of keys, whether they have a key in common."""
    owner = np.repeat(np.arange(len(keys)), keys.value_lengths())
    values, place, counts = np.unique(keys.flatten(), return_inverse=True, return_counts=True)
    useful = counts > 1
    column = np.cumsum(useful) - 1
    present = np.zeros((len(keys), int(useful.sum())), dtype=np.float32)
    present[owner[useful[place]], column[place[useful[place]]]] = 1
    return present @ present.T > 0


def _lowest_reached(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix reaches through links."""
    lowest = np.arange(len(linked))
    while True:
        reached = np.minimum(lowest, np.where(linked, lowest, len(linked)).min(axis=1))
        if (reached == lowest).all():
            return lowest
        lowest = reached


def linked_embeddings(embeddings: DataFrame, least_cosine: float = 0.98, tables: int = 8, scale: float = 0.5, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least `least_cosine`, and group them.

    The result has one row per input row: the id column, n_links (other vectors
    linked directly), component_id (the smallest id that links reach) and kept
    (whether that is the row's own id). More `tables` find more of the links; with
    eight, about one in ten thousand at a cosine of 0.98 is missed.

    Vectors that are null, empty or all zero, that hold a null or a number that isn't
    finite, and those without a label link with nothing. Vectors of different
    length aren't compared. Equal vectors are compared once for all of them. Rows
    that repeat an id count each. Other columns are ignored. An empty table gives
    no rows.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema[id_column].dataType.simpleString()
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("class", F.when(usable, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label", F.lit(1)).alias("b"))))
    classes = stored(
        rows.where("class is not null").groupBy("class").agg(F.min("id").alias("member"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.xxhash64(F.first("label")).alias("label")),
        "vectors",
    )

    def keys_of(vectors: pa.Array, labels: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Unit vectors and their keys, for rows of equal length at a time."""
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            units = _unit_rows(vectors.take(pa.array(chosen)))
            label = labels.take(pa.array(chosen)).to_numpy().view(np.uint64)
            yield chosen, units, mix(lattice_keys(units, tables, scale) ^ mix(label + np.uint64(length))[:, None])

    def cell_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, keys in keys_of(*batch.columns):
            yield np.concatenate([np.unique(row) for row in keys])

    met = spark.sparkContext.broadcast(seen_filter(classes.select("vector", "label"), cell_hashes, times=2))

    def to_cells(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        """The keys of cells that other vectors may share, in ascending order."""
        out: list = [None] * len(vectors)
        for chosen, _, keys in keys_of(vectors, labels):
            shared = contains(met.value, keys.ravel()).reshape(keys.shape)
            for row, values, maybe in zip(chosen, keys, shared, strict=True):
                out[row] = np.unique(values[maybe]).view(np.int64)
        return pa.array(out, pa.list_(pa.int64()))

    shared = classes.select("member", "copies", "vector", F.arrow_udf(to_cells, "array<bigint>")("vector", "label").alias("keys"))
    # a vector takes its smaller keys along, which tell where else a pair meets
    # posexplode() would let Spark filter by the number of keys first, and so compute them twice
    cells = shared.select("*", F.posexplode_outer("keys").alias("place", "key")).where("key is not null")
    cells = cells.withColumn("smaller_keys", F.slice("keys", 1, F.col("place"))).drop("keys", "place")
    # most cells hold a few vectors, so Python gets many of them at once: half a block if all keys of a vector are shared
    drawers = max(1, 6 * tables * classes.count() // BLOCK_VECTORS)
    cells = cells.withColumn("drawer", F.pmod("key", F.lit(drawers)))
    # a drawer with many vectors is compared block by block
    blocks = cells.groupBy("drawer").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = cells.join(blocks, "drawer").withColumn("side", F.pmod(F.xxhash64("vector"), "blocks").cast("int"))
    placed = placed.withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("side", "opposite"), "high": F.greatest("side", "opposite"), "length": F.size("vector")}).drop("blocks", "opposite")

    def link(drawer: pa.Table) -> pa.Table:
        drawer = drawer.combine_chunks()
        units, smaller_keys = _unit_rows(drawer["vector"].chunk(0)), drawer["smaller_keys"].chunk(0)
        keys, sides, copies = (drawer[name].to_numpy() for name in ("key", "side", "copies"))
        two_sides = drawer["low"][0] != drawer["high"][0]
        order = np.argsort(keys)
        found = [(order[:0], copies[:0], order[:0])]
        for cell in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            linked = units[cell] @ units[cell].T >= least_cosine
            np.fill_diagonal(linked, False)
            if two_sides:
                linked &= sides[cell][:, None] != sides[cell]
            if linked.any():
                # a pair counts in the cell with the smallest key that both have
                links = (linked & ~_share_a_key(smaller_keys.take(pa.array(cell)))) @ copies[cell]
                lowest = _lowest_reached(linked)
                some = (links > 0) | (lowest != np.arange(len(cell)))
                found.append((cell[some], links[some], cell[lowest[some]]))
        members, links, others = map(np.concatenate, zip(*found, strict=True))
        return pa.table([drawer["member"].take(pa.array(members)), pa.array(links, pa.int64()), drawer["member"].take(pa.array(others))], names=["member", "links", "other"])

    links = stored(placed.groupBy("drawer", "length", "low", "high").applyInArrow(link, f"member {id_type}, links bigint, other {id_type}"), "vector_links")
    groups = connected_components(links.select("member", "other"))
    counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    named = (
        classes.select("class", "member", "copies").join(counts, "member", "left").join(groups, F.col("member") == F.col("node"), "left")
        .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "member").alias("component_id"))
    )
    result = rows.select("id", "class").join(named, "class", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
