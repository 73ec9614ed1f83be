"""Embedding deduplication by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

Vectors are projected onto many random lines and sorted along each. Two vectors collide on a line if one lies in
the window centred on the other. A pair at the threshold collides on most lines and an unrelated pair on few, so
cosine similarity is computed only for pairs that reach a collision threshold derived from the binomial distribution.

Windows alone still leave a fixed fraction of all pairs to count, so a large label is first partitioned into cells
(LSH buckets) by random hyperplanes, using as many independent hash tables as are needed to preserve recall. An
oversized cell, such as a dense cluster, is split into blocks and processed in tiles (block pairs). Tasks return
edge counts and a spanning forest, never the full edge list.

Near-duplicates of a few vectors can dominate a label. The vectors within half the threshold angle of a centre form
a core, which is a clique by the triangle inequality. Edges within a core are counted without comparing the pairs,
and its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.batches import sizes_to_offsets, iter_slices
from tillwatch.llm.components import UnionFind, with_component_id
from tillwatch.llm.decisions import join_decisions, hash_128
from tillwatch.llm.vectors import is_valid_vector, to_matrix, normalize_rows
from tillwatch.scratch import materialize

_MAX_HYPERPLANES = 32

# A core requires at least this many vectors on the same side of every hyperplane.
_MIN_DENSE_CELL_SIZE = 20
_NO_CORE = 0

# Each hash table shuffles the vectors once, so limit how many tables are processed at a time.
_TABLES_PER_PASS = 4

# Counters for this many pairs fit in the CPU cache.
_MAX_COLLISION_COUNTERS = 250_000


@dataclass(frozen=True)
class LshSettings:
    """LSH parameters. Two vectors are near-duplicates if their cosine similarity is at least `min_cosine`.

    `miss_rate` bounds the false negative rate for pairs exactly at the threshold; it is far lower for closer pairs.
    `lines` is the number of random projections, and `window` the window half-width in standard deviations of a
    threshold pair's projected offset. `cell_rows` is the minimum target cell size, and a task holds two blocks of
    about `block_rows` vectors. A label has at most `cores` cores. Any further dense clusters are compared in tiles,
    with the same result.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-6
    lines: int = 32
    window: float = 2.0
    cell_rows: int = 1_024
    block_rows: int = 4_096
    cores: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1 and 0 < self.miss_rate < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "min_cosine and miss_rate must lie between 0 and 1, and lines between 1 and 255"
            )

    @property
    def half_width(self) -> float:
        return self.window * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def needed(self) -> int:
        """The highest collision threshold whose false negative rate is at most half of `miss_rate`."""
        p_collision = math.erf(self.window / math.sqrt(2))
        pmf = (
            math.comb(self.lines, n)
            * p_collision**n
            * (1 - p_collision) ** (self.lines - n)
            for n in range(self.lines)
        )
        return sum(cdf <= self.miss_rate / 2 for cdf in accumulate(pmf))

    def tables(self, hyperplanes: int) -> int:
        """Return the number of hash tables needed for a pair to share a cell, within the other half of `miss_rate`."""
        p_separated = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** hyperplanes
        return (
            math.ceil(math.log(self.miss_rate / 2, p_separated)) if hyperplanes else 1
        )

    def directions(self, stream: int, dim: int, count: int) -> np.ndarray:
        """Return Gaussian directions that are identical across tasks. Increasing `dim` only appends components."""
        return np.random.default_rng([self.seed, stream]).standard_normal((dim, count))


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and keeps squares of extreme doubles in range."""
    matrix = to_matrix(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_collisions(
    queries: np.ndarray, targets: np.ndarray, settings: LshSettings
) -> Iterator[tuple[slice, np.ndarray]]:
    """Given projections, yield slices of `queries` with a mask of the `targets` that reach the collision threshold."""
    rank_dtype = np.min_scalar_type(len(targets))
    order = targets.T.argsort()
    ranks = order.argsort().astype(rank_dtype)
    lines = list(zip(np.take_along_axis(targets.T, order, axis=1), queries.T))
    starts = np.array(
        [line.searchsorted(centres - settings.half_width) for line, centres in lines],
        rank_dtype,
    )
    stops = np.array(
        [
            line.searchsorted(centres + settings.half_width, "right")
            for line, centres in lines
        ],
        rank_dtype,
    )
    min_collisions = settings.needed
    for chunk in iter_slices(len(queries), _MAX_COLLISION_COUNTERS // len(targets)):
        counts = np.zeros((len(queries[chunk]), len(targets)), np.uint8)
        for rank, start, stop in zip(
            ranks, starts[:, chunk, None], stops[:, chunk, None]
        ):
            # Ranks are unsigned, so those before the window wrap around and also fail the comparison.
            counts += (rank - start < stop - start).view(np.uint8)
        yield chunk, counts >= min_collisions


def _link_tile(key: tuple, tile: pa.Table, settings: LshSettings) -> pa.Table:
    """Return each matched `node` with its count of matching rows in this tile and its component's root as `lower`."""
    *_, low_block, high_block = (value.as_py() for value in key)
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    earlier_cells = np.asarray(pc.list_flatten(tile["earlier_cells"])).reshape(
        len(tile), -1
    )
    vectors = _rescale_embeddings(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    projections = normalize_rows(vectors) @ settings.directions(
        0, vectors.shape[1], settings.lines
    )

    union_find = UnionFind(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    low = np.flatnonzero(blocks == low_block)
    high = np.flatnonzero(blocks == high_block)
    for chunk, is_candidate in (
        _find_collisions(projections[low], projections[high], settings)
        if len(high)
        else ()
    ):
        if low_block == high_block:
            is_candidate &= low[chunk, None] < high
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = low[chunk][row_mask]
        right = high[column_mask]
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        is_match = is_candidate[row_mask][:, column_mask] & (
            cosines >= settings.min_cosine
        )
        # Count a pair only in the first table where it shares a cell. A core acts as a cell preceding all tables.
        for cells in earlier_cells.T:
            is_match &= cells[left, None] != cells[right]
        degrees[left] += is_match @ copies[right]
        degrees[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match)
        union_find.link(left[rows], right[columns])
    return pa.table(
        {"node": nodes, "lower": union_find.lowest(nodes), "links": degrees}
    ).filter(degrees > 0)


def _choose_lsh_params(size: Column, settings: LshSettings) -> Column:
    """Choose the `hyperplanes` and `tables` that minimize the pairs to count for a label of `size` vectors."""

    def build_candidate(hyperplanes: int) -> Column:
        tables = settings.tables(hyperplanes)
        cost = tables * greatest(size / 2**hyperplanes, lit(settings.cell_rows))
        return struct(
            cost.alias("cost"),
            lit(hyperplanes).alias("hyperplanes"),
            lit(tables).alias("tables"),
        )

    return least(*map(build_candidate, range(_MAX_HYPERPLANES + 1)))


def _assign_cells(hyperplanes: Column, tables: Column, settings: LshSettings) -> Column:
    """Return an array with the cell of `embedding` in each hash table."""

    @arrow_udf("array<long>")
    def hash_to_cells(
        embeddings: pa.Array, plane_counts: pa.Array, table_counts: pa.Array
    ) -> pa.Array:
        vectors = _rescale_embeddings(embeddings)
        bits = plane_counts.to_numpy().astype(np.int64)
        counts = table_counts.to_numpy()
        cells = np.empty((len(vectors), counts.max()), np.int64)
        for table in range(counts.max()):
            normals = settings.directions(
                1 + table, vectors.shape[1], _MAX_HYPERPLANES
            )[:, : bits.max()]
            cells[:, table] = (
                (vectors @ normals > 0) @ (1 << np.arange(bits.max())) % (1 << bits)
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), cells[np.arange(counts.max()) < counts[:, None]]
        )

    return hash_to_cells("embedding", hyperplanes, tables)


def _compute_core_centres(
    distinct_df: DataFrame, labels_df: DataFrame, settings: LshSettings
) -> DataFrame:
    """Compute the mean (`centre`) of each label's densest fine-grained cells. `core` ranks them from 1, densest first.

    Each centre costs one cosine per vector in its label, so its cell must contain about that many pairs.
    """
    cell_keys = ["label", "spot"]
    cell_size = col("count").cast("double")
    hashed_df = distinct_df.withColumn(
        "spot", _assign_cells(lit(_MAX_HYPERPLANES), lit(1), settings)[0]
    )
    dense_cells_df = (
        hashed_df.groupBy(cell_keys)
        .count()
        .filter(cell_size >= _MIN_DENSE_CELL_SIZE)
        .join(labels_df, "label")
        .filter(cell_size * cell_size >= col("size"))
        .select(
            *cell_keys,
            row_number()
            .over(Window.partitionBy("label").orderBy(cell_size.desc(), "spot"))
            .alias("core"),
        )
        .filter(col("core") <= settings.cores)
    )
    return (
        hashed_df.join(materialize(dense_cells_df), cell_keys)
        .select("label", "core", posexplode("embedding").alias("axis", "component"))
        .groupBy("label", "core", "axis")
        .agg(avg("component").alias("mean"))
        .groupBy("label", "core")
        .agg(expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
    )


def _find_core_members(
    distinct_df: DataFrame, centres_df: DataFrame, settings: LshSettings
) -> DataFrame:
    """Return the `label`, `node`, `copies` and `core` of each core member. If several cores match, use the lowest."""

    @arrow_udf("double")
    def cosine_similarity(embeddings: pa.Array, centre: pa.Array) -> pa.Array:
        left = normalize_rows(_rescale_embeddings(embeddings))
        right = normalize_rows(_rescale_embeddings(centre))
        dim = min(left.shape[1], right.shape[1])
        return pa.array((left[:, :dim] * right[:, :dim]).sum(axis=1))

    is_in_core = (
        cosine_similarity("embedding", "centre")
        > math.cos(math.acos(settings.min_cosine) / 2) + 1e-9
    )
    members_df = distinct_df.join(centres_df, "label").filter(is_in_core)
    return members_df.groupBy("label", "node", "copies").agg(
        F.min("core").alias("core")
    )


def _build_core_edges(members_df: DataFrame) -> DataFrame:
    totals_df = members_df.groupBy("label", "core").agg(
        F.min("node").alias("lower"), F.sum("copies").alias("rows")
    )
    return members_df.join(materialize(totals_df), ["label", "core"]).selectExpr(
        "node", "lower", "rows - copies AS links"
    )


def _plan_block_layout(
    members_df: DataFrame, cell_keys: list[str], settings: LshSettings
) -> DataFrame:
    """Return the block layout, one row per cell and `core`, omitting cells that are a single shared block.

    Of a cell's `blocks`, a core larger than half a block gets `own_blocks` dedicated ones, starting at `first_block`.
    All other vectors are hash-partitioned across the `shared_blocks`, which come first.
    """
    row_count = col("count")
    own_blocks = col("own_blocks")
    cell_window = Window.partitionBy(cell_keys)
    is_large_core = (col("core") != _NO_CORE) & (2 * row_count > settings.block_rows)
    shared_blocks = ceil(
        F.sum(when(own_blocks == 0, row_count).otherwise(0)).over(cell_window)
        / settings.block_rows
    )
    return (
        members_df.groupBy(*cell_keys, "core")
        .count()
        .withColumn(
            "own_blocks",
            when(is_large_core, ceil(row_count / settings.block_rows)).otherwise(0),
        )
        .withColumns(
            {
                "shared_blocks": shared_blocks,
                "blocks": shared_blocks + F.sum(own_blocks).over(cell_window),
            }
        )
        .filter("blocks > 1 OR own_blocks > 0")
        .withColumn(
            "first_block",
            col("shared_blocks")
            + F.sum(own_blocks).over(cell_window.orderBy("core"))
            - own_blocks,
        )
    )


def _build_table_edges(
    hashed_df: DataFrame, tables: range, settings: LshSettings
) -> DataFrame:
    """Find edges in `tables`. Each pair of a cell's blocks is a tile, unless both are dedicated to the same core."""
    cell_keys = ["label", "table", "cell"]
    node_hash = xxhash64("node")
    # With a non-outer explode, Spark would compute the cells a second time just to check that the array is non-empty.
    members_df = hashed_df.select(
        "*", posexplode_outer("cells").alias("table", "cell")
    ).filter(col("table").isin(*tables))
    own_block = when(
        col("own_blocks") > 0, col("first_block") + pmod(node_hash, "own_blocks")
    )
    return (
        members_df.join(
            materialize(_plan_block_layout(members_df, cell_keys, settings)),
            [*cell_keys, "core"],
            "left",
        )
        .fillna({"blocks": 1, "shared_blocks": 1, "own_blocks": 0, "first_block": 0})
        .filter("own_blocks < blocks")
        .withColumn("block", own_block.otherwise(pmod(node_hash, "shared_blocks")))
        .withColumn(
            "core_cell",
            when(col("core") == _NO_CORE, col("node")).otherwise(-col("core")),
        )
        .withColumn(
            "earlier_cells", expr("array_append(slice(cells, 1, table), core_cell)")
        )
        .withColumn("other", expr("explode(sequence(0L, blocks - own_blocks - 1))"))
        .withColumn("other", expr("if(other < first_block, other, other + own_blocks)"))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            *cell_keys,
            "low_block",
            "high_block",
            "block",
            "node",
            "copies",
            "embedding",
            "earlier_cells",
        )
        .groupBy(*cell_keys, "low_block", "high_block")
        .applyInArrow(
            lambda key, tile: _link_tile(key, tile, settings),
            "node long, lower long, links long",
        )
    )


def near_duplicate_vectors(
    vectors: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Cluster rows with the same `label` into near-duplicate groups by the cosine similarity of their `embedding`.

    Returns one row per input row: its `vec_id`, the number of other rows it matches (`n_links`), the smallest id in
    its connected component (`component_id`), and whether it has that id (`kept`).

    - A row with a null label, or whose vector is null, zero or has null or non-finite components, matches nothing.
      Shorter vectors are zero-padded.
    - Identical vectors are deduplicated before the search. They match each other, as do duplicate rows.
    - A row with a null id is matched like any other. It is kept only if every id in its component is null.
    - Other columns are ignored. Empty input gives empty output.
    """
    input_df = vectors.select(
        "vec_id",
        "embedding",
        when(is_valid_vector("embedding"), col("label")).alias("label"),
    )
    input_df = input_df.withColumns(hash_128("embedding"))
    join_keys = {name: col(name) for name in ("label", "hash_a", "hash_b")}
    grouped = input_df.filter("label IS NOT NULL").groupBy(*join_keys, "embedding")
    counts_df = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        counts_df.withColumn("node", monotonically_increasing_id())
    )

    sizes_df = (
        distinct_df.groupBy("label").agg(F.count("*").alias("size")).filter("size > 1")
    )
    lsh_params = _choose_lsh_params(col("size"), settings)
    labels_df = materialize(
        sizes_df.withColumn("cut", lsh_params).select("label", "size", "cut.*")
    )
    tables = range(labels_df.agg(F.max("tables")).first()[0] or 1)
    centres_df = materialize(_compute_core_centres(distinct_df, labels_df, settings))
    core_members_df = materialize(_find_core_members(distinct_df, centres_df, settings))
    hashed_df = (
        distinct_df.join(labels_df, "label")
        .join(core_members_df.select("node", "core"), "node", "left")
        .fillna({"core": _NO_CORE})
        .withColumn("cells", _assign_cells(col("hyperplanes"), col("tables"), settings))
    )
    edge_dfs = (
        _build_table_edges(hashed_df, tables[chunk], settings)
        for chunk in iter_slices(len(tables), _TABLES_PER_PASS)
    )
    edges_df = reduce(
        DataFrame.union, map(materialize, edge_dfs), _build_core_edges(core_members_df)
    )

    nodes_df = distinct_df.drop("embedding").join(
        edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components_df = with_component_id(
        nodes_df, edges_df.filter("node != lower").select("node", "lower")
    )
    joined_df, struct_name = join_decisions(
        input_df.drop("embedding"), components_df, join_keys
    )
    decision = col(struct_name)
    component_id = coalesce(decision.component_id, col("vec_id"))
    return joined_df.select(
        "vec_id",
        (zeroifnull(decision.links) + zeroifnull(decision.copies - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
