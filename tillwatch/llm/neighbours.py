"""Approximate maximum inner product search with balanced posting lists (Chen et al., "SPANN", 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to the posting list of its nearest centroid, and
replicated to other lists if it lies near a boundary. A query finds centroids through an in-memory graph and probes
the lists within a given distance ratio of the nearest one. That ratio is calibrated against exact search results.

For the scan, the lists are concatenated and split into equal-sized shards (the `shelf` column), and each shard's
queries are split into blocks. A task processes one shard and one block, regardless of skew in list size or popularity.
"""

import io
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from tillwatch.folders import Folder
from tillwatch.llm.batches import BatchIterator, sizes_to_offsets, iter_slices
from tillwatch.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from tillwatch.llm.decisions import hash_128
from tillwatch.llm.vectors import (
    MAX_MATRIX_ENTRIES,
    top_k_per_group,
    is_valid_vector,
    paired_dot_products,
    to_matrix,
    normalize_rows,
)
from tillwatch.schemas import empty_dataframe
from tillwatch.scratch import materialize
from tillwatch.session import task_slots, workload_defaults

logger = logging.getLogger(__name__)

_CONTENT = "postings"
_CENTROIDS_FILE = "_centroids.npy"
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SAMPLES_PER_LIST = 8
_MIN_WIDTH = 32


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and scanning the index.

    Centroids are fitted on at most `sample_values` vector components, or about 125,000 64-dimensional vectors. There
    is one centroid per `list_rows` vectors, capped at an eighth of the sample size. `replicas` and `boundary_slack`
    are passed to `assign_posting_lists`. A task holds at most about `shelf_values` components of indexed vectors
    and `block_queries` queries. Exact search is run for `calibration_queries` queries to find pruning settings
    that reach `target_recall`.
    """

    sample_values: int = 8_000_000
    list_rows: int = 128
    replicas: int = 4
    boundary_slack: float = 0.15
    shelf_values: int = 2_000_000
    block_queries: int = 8_192
    calibration_queries: int = 256
    target_recall: float = 0.97
    seed: int = 0


@dataclass(frozen=True)
class PruningSettings:
    """Limits a query to those of its `width` nearest lists that are within `ratio` times the nearest distance."""

    width: int
    ratio: float


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors onto the unit sphere so that a larger inner product with a query means a smaller distance."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _to_list_array(rows: np.ma.MaskedArray) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(rows.count(axis=1)), rows.compressed().astype(np.int32)
    )


@dataclass(frozen=True)
class _QueryRouter:
    """Routes queries to posting lists. `homes[i]` counts the vectors whose primary list is `list_nos[i]`."""

    graph: CentroidGraph
    list_nos: np.ndarray
    homes: np.ndarray
    k: int

    def candidates(
        self, queries: pa.Array, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nearest lists and their distance ratios for each chunk of queries.

        The ratio is 0 for the lists needed to cover more than k vectors, so those are never pruned.
        """
        centroids = self.graph.centroids
        width = max(width, self.k + 1)
        for chunk in iter_slices(
            len(queries),
            MAX_MATRIX_ENTRIES
            // max(len(centroids), width * self.graph.links.shape[1]),
        ):
            points = normalize_rows(to_matrix(queries[chunk], centroids.shape[1] - 1))
            nodes, distances = self.graph.search(
                np.pad(points, [(0, 0), (0, 1)]).astype(np.float32), width
            )
            is_required = self.homes[nodes].cumsum(axis=1) - self.homes[nodes] <= self.k
            yield self.list_nos[nodes], np.where(
                is_required, 0, distances / distances[:, :1]
            )


class _TopKAccumulator:
    """Tracks the running top `k` vectors for each query in a task."""

    def __init__(self, queries: pa.Table, width: int, k: int):
        self.ids = queries["query_id"].to_numpy()
        self.queries = to_matrix(queries["embedding"], width)
        self.k = k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)

    def offer(self, rows: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score `vectors` against the queries at indices `rows`, and update their top k.

        A matrix product selects candidates, with a tolerance for rounding error. These are then rescored pairwise,
        so that a vector gets the same score in every list and task.
        """
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for chunk in iter_slices(
            len(rows), MAX_MATRIX_ENTRIES // max(len(vectors), self.k**2)
        ):
            query_rows = rows[chunk]
            queries = self.queries[rows[chunk]]
            is_self_match = self.ids[query_rows, None] == vec_ids
            approx_scores = np.where(is_self_match, -np.inf, queries @ vectors.T)
            threshold = self.scores[query_rows, -1]
            if len(vectors) > self.k:
                threshold = np.maximum(
                    threshold, np.partition(approx_scores, -self.k)[:, -self.k]
                )
            tolerance = 1e-12 * max_norm * np.linalg.norm(queries, axis=1)
            query_idx, vector_idx = np.nonzero(
                (approx_scores >= (threshold - tolerance)[:, None]) & ~is_self_match
            )
            scores = paired_dot_products(queries, vectors, query_idx, vector_idx)
            top_idx = top_k_per_group(query_idx, scores, vec_ids[vector_idx], self.k)
            self._merge(
                query_rows[query_idx[top_idx]],
                vec_ids[vector_idx[top_idx]],
                scores[top_idx],
            )

    def _merge(self, rows: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray) -> None:
        is_new = ~(
            (self.found[rows] == vec_ids[:, None])
            & (self.scores[rows] == scores[:, None])
        ).any(axis=1)
        changed_rows = np.unique(rows[is_new])
        rows = np.concatenate([rows[is_new], changed_rows.repeat(self.k)])
        vec_ids = np.concatenate([vec_ids[is_new], self.found[changed_rows].ravel()])
        scores = np.concatenate([scores[is_new], self.scores[changed_rows].ravel()])
        top_idx = top_k_per_group(rows, scores, vec_ids, self.k).reshape(-1, self.k)
        self.found[changed_rows], self.scores[changed_rows] = (
            vec_ids[top_idx],
            scores[top_idx],
        )

    def hits(self) -> pa.RecordBatch:
        columns = {
            "query_id": self.ids.repeat(self.k),
            "vec_id": self.found.ravel(),
            "score": self.scores.ravel(),
        }
        return pa.record_batch(columns).filter(self.scores.ravel() > -np.inf)


def _scan_shard(probes: pa.Table, postings: pa.Table, width: int, k: int) -> pa.Table:
    top_k = _TopKAccumulator(probes, width, k)
    probe_lists = probes["lists"].combine_chunks()
    query_rows = pc.list_parent_indices(probe_lists).to_numpy()
    list_nos = probe_lists.flatten().to_numpy()
    postings = postings.sort_by("list_no")
    for list_no, start, size in zip(
        *np.unique(
            postings["list_no"].to_numpy(), return_index=True, return_counts=True
        )
    ):
        entries = postings.slice(start, size)
        top_k.offer(
            query_rows[list_nos == list_no],
            entries["vec_id"].to_numpy(),
            to_matrix(entries["embedding"], width),
        )
    return pa.Table.from_batches([top_k.hits()])


def _scan_brute_force(
    queries: pa.Table, width: int, k: int, batches: BatchIterator
) -> BatchIterator:
    top_k = _TopKAccumulator(queries, width, k)
    for batch in batches:
        top_k.offer(
            np.arange(len(queries)),
            batch["vec_id"].to_numpy(),
            to_matrix(batch["embedding"], width),
        )
    yield top_k.hits()


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct hits for each query.

    Spark applies the rank limit before the shuffle. Replicas of a vector share a rank and are deduplicated.
    """
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the lexicographically smallest valid vector per id. Vectors are compared only for duplicate ids."""
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_vectors = rows.filter(isnotnull("vec_id") & is_valid_vector("embedding"))
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_vectors
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_rows(
    rows: DataFrame, key: str, sample_size: int, total_rows: int
) -> pa.Table:
    """Collect a deterministic sample of about `sample_size` rows, and never more."""
    key_hash = pmod(xxhash64(key), lit(2**40))
    fraction = (sample_size + 4 * math.sqrt(sample_size)) / max(total_rows, 1)
    return (
        rows.filter(key_hash < fraction * 2**40)
        .orderBy(key_hash, key)
        .limit(sample_size)
        .toArrow()
    )


def _fit_centroids(
    vectors: DataFrame, settings: IndexSettings
) -> tuple[np.ndarray, float]:
    """Return the centroids, fitted on a deduplicated sample, and the maximum vector norm."""
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    num_rows, dim, max_norm = vectors.agg(
        count("*"), F.max(F.size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    if not num_rows:
        return np.empty((0, 1), np.float32), 1.0
    sample = _sample_rows(
        vectors, "vec_id", max(settings.sample_values // dim, 32), num_rows
    )
    points = [
        _lift_to_unit_sphere(to_matrix(batch["embedding"], dim), max_norm)
        for batch in sample.to_batches(10_000)
    ]
    points = np.unique(np.concatenate(points), axis=0)
    num_centroids = min(
        math.ceil(num_rows / settings.list_rows),
        math.ceil(len(points) / _MIN_SAMPLES_PER_LIST),
    )
    return fit_balanced_centroids(points, num_centroids, settings.seed), max_norm


def build_index(
    vectors: DataFrame, path: str, settings: IndexSettings = IndexSettings()
) -> "NeighbourIndex":
    """Index every valid `embedding` by `vec_id`, and write the index to a new folder at `path`.

    Rows are skipped if the id is null, or if the vector is null, zero or has null or non-finite components.
    Duplicate ids keep their lexicographically smallest vector. Short vectors are zero-padded, and other
    columns are ignored. Empty input gives an index that returns no results.
    """
    folder = Folder(vectors.sparkSession, path)
    with workload_defaults(folder.spark), folder.publishing(_CONTENT) as staging:
        valid_vectors = _select_valid_vectors(vectors)
        centroids, max_norm = _fit_centroids(valid_vectors, settings)

        @arrow_udf("array<int>")
        def assign_lists(embeddings: pa.Array) -> pa.Array:
            lifted = _lift_to_unit_sphere(
                to_matrix(embeddings, centroids.shape[1] - 1), max_norm
            )
            return _to_list_array(
                assign_posting_lists(
                    lifted, centroids, settings.replicas, settings.boundary_slack
                )
            )

        valid_vectors.withColumns(
            {"lists": assign_lists("embedding"), **hash_128("embedding")}
        ).write.parquet(staging.path)
        buffer = io.BytesIO()
        np.save(buffer, centroids)
        staging.write_file(_CENTROIDS_FILE, buffer.getvalue())
    return NeighbourIndex(folder.spark, path, settings)


class NeighbourIndex:
    """An index written to `path` by `build_index`. `posted` holds each vector with its posting `lists`."""

    def __init__(
        self, spark: SparkSession, path: str, settings: IndexSettings = IndexSettings()
    ):
        postings_folder = Folder(spark, path) / _CONTENT
        self.settings = settings
        self.posted = spark.read.parquet(postings_folder.path)
        self.centroids = np.load(io.BytesIO(postings_folder.read_file(_CENTROIDS_FILE)))

    def search(
        self, queries: DataFrame, k: int, pruning: PruningSettings | None = None
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query, excluding the vector with the query's own id.

        `queries` follows the same schema and validation rules as the indexed table. The result has `query_id`,
        a 1-based `rank`, `vec_id` and `score`, the double-precision inner product. Ties go to the smaller id.
        If `pruning` is omitted, it is calibrated automatically.
        """
        queries = materialize(
            _select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        total = queries.count()
        if not (total and len(self.centroids)):
            return _rank_top_k(empty_dataframe(queries.sparkSession, _HITS_SCHEMA), k)
        with workload_defaults(queries.sparkSession):
            search = _TopKSearch(self, k)
            if pruning is None:
                pruning = search.calibrate(
                    _sample_rows(
                        queries, "query_id", self.settings.calibration_queries, total
                    )
                )
            return _rank_top_k(search.scan(search.routed(queries, pruning)), k)


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids among identical vectors. Ties go to the smaller id, so no others can be top k."""
    hash_cols = ["hash_a", "hash_b"]
    row_number = (
        F.row_number()
        .over(Window.partitionBy(hash_cols).orderBy("vec_id"))
        .alias("place")
    )
    cutoffs = vectors.select(
        *hash_cols, col("vec_id").alias("last_id"), row_number
    ).filter(col("place") == k + 1)
    retained = vectors.join(materialize(cutoffs), hash_cols, "left").filter(
        "last_id IS NULL OR vec_id <= last_id"
    )
    return retained.select("vec_id", "embedding", "lists")


class _TopKSearch:
    """Runs the calibration, routing and scan stages of a single top-`k` search."""

    def __init__(self, index: NeighbourIndex, k: int):
        self.spark = index.posted.sparkSession
        self.settings = index.settings
        self.k = k
        self.width = index.centroids.shape[1] - 1
        self.posted = _drop_excess_duplicates(index.posted, k)
        postings = self.posted.select(posexplode("lists").alias("choice", "list_no"))
        stats = postings.groupBy("list_no").agg(
            expr("count(*) AS size"), expr("count_if(choice = 0) AS homes")
        )
        self.lists = stats.filter("homes > 0").toArrow().sort_by("list_no")
        list_nos = self.lists["list_no"].to_numpy()
        graph = CentroidGraph.over(index.centroids[list_nos], self.settings.seed)
        self._router = _QueryRouter(graph, list_nos, self.lists["homes"].to_numpy(), k)

    def calibrate(self, queries: pa.Table) -> PruningSettings:
        """Double the beam width until recall exceeds the target, then pick the smallest ratio that still meets it."""
        hits = self.posted.drop("lists").mapInArrow(
            partial(_scan_brute_force, queries, self.width, self.k), _HITS_SCHEMA
        )
        truth = (
            materialize(_rank_top_k(hits, self.k))
            .join(self.posted, "vec_id")
            .select("query_id", "lists")
            .toArrow()
        )
        if not len(truth):
            return PruningSettings(_MIN_WIDTH, 1.0)
        true_lists = truth["lists"].combine_chunks()
        query_rows = pc.index_in(truth["query_id"], queries["query_id"]).to_numpy()[
            pc.list_parent_indices(true_lists)
        ]
        target_recall = self.settings.target_recall
        width = _MIN_WIDTH
        while True:
            lists, ratios = map(
                np.concatenate,
                zip(*self._router.candidates(queries["embedding"], width)),
            )
            ratio_matrix = np.full(
                (
                    len(queries),
                    max(lists.max(), pc.max(true_lists.flatten()).as_py()) + 1,
                ),
                np.inf,
            )
            np.put_along_axis(ratio_matrix, lists, ratios, axis=1)
            min_ratios = np.minimum.reduceat(
                ratio_matrix[query_rows, true_lists.flatten()],
                true_lists.offsets.to_numpy()[:-1],
            )
            if np.isfinite(min_ratios).mean() >= (1 + target_recall) / 2:
                pruning = PruningSettings(
                    width,
                    float(np.quantile(min_ratios, target_recall, method="higher")),
                )
                logger.info(
                    "%s has a recall of %.3f in calibration",
                    pruning,
                    (min_ratios <= pruning.ratio).mean(),
                )
                return pruning
            width *= 2

    def routed(self, queries: DataFrame, pruning: PruningSettings) -> DataFrame:
        router = self._router

        @arrow_udf("array<int>")
        def select_probe_lists(embeddings: pa.Array) -> pa.Array:
            candidates = router.candidates(embeddings, pruning.width)
            selected = (
                np.ma.masked_array(lists, ratios > pruning.ratio)
                for lists, ratios in candidates
            )
            return pa.concat_arrays(map(_to_list_array, selected))

        return materialize(queries.withColumn("lists", select_probe_lists("embedding")))

    def scan(self, routed_queries: DataFrame) -> DataFrame:
        width, k = self.width, self.k
        *starts, total_postings = sizes_to_offsets(
            self.lists["size"].to_numpy()
        ).tolist()
        num_shards = max(
            math.ceil(total_postings * width / self.settings.shelf_values),
            task_slots(self.spark),
        )
        shard_rows = math.ceil(total_postings / num_shards)
        # Safe to broadcast: there is one row per centroid, so the size is bounded by the sample.
        layout = broadcast(
            self.spark.createDataFrame(
                self.lists.append_column("start", pa.array(starts))
            )
        )

        shards = expr(
            f"explode(sequence(start div {shard_rows}, (start + size - 1) div {shard_rows})) AS shelf"
        )
        query_lists = routed_queries.select(
            "query_id", explode("lists").alias("list_no")
        ).join(layout, "list_no")
        by_shard = query_lists.select("query_id", "list_no", shards).groupBy(
            "query_id", "shelf"
        )
        probes = materialize(by_shard.agg(collect_list("list_no").alias("lists")))
        num_blocks = ceil(count("*") / self.settings.block_queries)
        block_counts = materialize(
            probes.groupBy("shelf").agg(num_blocks.alias("blocks"))
        )

        query_blocks = (
            probes.join(block_counts, "shelf")
            .join(routed_queries.drop("lists"), "query_id")
            .selectExpr(
                "shelf",
                "pmod(xxhash64(query_id), blocks) AS block",
                "query_id",
                "embedding",
                "lists",
            )
        )
        postings = (
            self.posted.withColumn("list_no", explode("lists"))
            .join(layout, "list_no")
            .withColumn(
                "shelf",
                expr(f"(start + pmod(xxhash64(vec_id), size)) div {shard_rows}"),
            )
            .join(block_counts, "shelf")
            .selectExpr(
                "shelf",
                "explode(sequence(0L, blocks - 1)) AS block",
                "list_no",
                "vec_id",
                "embedding",
            )
        )
        cogrouped = query_blocks.groupBy("shelf", "block").cogroup(
            postings.groupBy("shelf", "block")
        )
        return cogrouped.applyInArrow(
            lambda block, shard: _scan_shard(block, shard, width, k), _HITS_SCHEMA
        )
