"""Approximate nearest neighbour search using balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to adjacent
lists. A query finds nearby centroids in a graph, prunes those much farther away than the nearest, and runs an exact
search over the remaining lists. The number of lists to probe is calibrated so that a sample of queries reaches the
target recall against a brute-force search.

Vectors are excluded, as both queries and candidates, if they are null or zero, contain a null or non-finite component,
have a null id, or differ from the most common dimension. Duplicate rows count once, an id with multiple vectors is
scored by its minimum distance, and ties are broken by the smaller id. Empty input produces an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rankflow.llm.centroids import CentroidGraph, blocks, squared_distances
from rankflow.llm.sampling import sample_by_hash
from rankflow.llm.tasks import Batches, map_batches
from rankflow.operators.partitioning import repartition_if_small
from rankflow.reporting import log
from rankflow.sources.scratch import materialize

CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Approximate number of vectors, and of queries, compared in one tile. Longer posting lists are split across tiles.
TILE_ROWS = 2_048


@dataclass(frozen=True)
class SearchConfig:
    """Indexing and search settings.

    ``replicas`` and ``slack`` limit how many posting lists a vector is assigned to, and ``recall`` determines how many
    a query probes. Centroids are fitted on ``sample_per_list`` vectors per list, capped at ``max_sample_values``
    scalar values, which also bounds the broadcast size. Recall is measured on ``trial_queries`` vectors.
    """

    list_size: int = 256
    replicas: int = 3
    slack: float = 0.1
    recall: float = 0.96
    sample_per_list: int = 64
    max_sample_values: int = 2**24
    trial_queries: int = 200
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision Euclidean distance.
    A query never matches its own id. Queries with too few candidates fall back to scanning all posting lists.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    modal_dim = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dim is None:
        return spark.createDataFrame([], NEIGHBOUR_SCHEMA)
    has_modal_dim = F.size("embedding") == modal_dim["length"]
    # Among identical vectors, only the k + 1 smallest ids can appear in a result, so drop the rest.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    corpus = (
        valid_vectors.filter(has_modal_dim)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    corpus = materialize(corpus, "vectors")

    sample, num_lists = _sample_vectors(corpus, modal_dim["length"], settings)
    graph = spark.sparkContext.broadcast(
        CentroidGraph.fit(_to_matrix(sample), num_lists, settings.seed)
    )
    index = _assign_posting_lists(
        corpus,
        lambda matrix: graph.value.assign(matrix, settings.replicas, settings.slack),
    )
    num_probes, max_ratio = _calibrate_probes(
        index, graph, sample.slice(0, settings.trial_queries), k, settings.recall
    )

    valid_queries = _filter_valid_vectors(queries).filter(has_modal_dim).distinct()
    routed_queries = _assign_posting_lists(
        valid_queries,
        lambda matrix: [
            graph.value.select(query, num_probes, max_ratio) for query in matrix
        ],
    )
    neighbours = materialize(
        _search_posting_lists(index, routed_queries, k), "neighbours"
    )
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = routed_queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    full_scan_queries = incomplete_queries.withColumn(
        "lists", F.sequence(F.lit(0), F.lit(num_lists - 1))
    )
    return neighbours.join(complete_ids, "query_id", "left_semi").union(
        _search_posting_lists(index, full_scan_queries, k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(rows.num_rows, -1)


def _sample_vectors(
    rows: DataFrame, length: int, settings: SearchConfig
) -> tuple[pa.Table, int]:
    """Return the vectors with the lowest hashes, in hash order, and the number of posting lists to build."""
    row_count = rows.count()
    max_sample_size = max(settings.max_sample_values // length, 1)
    num_lists = max(
        min(
            row_count // settings.list_size, max_sample_size // settings.sample_per_list
        ),
        1,
    )
    sample_size = min(
        max(num_lists * settings.sample_per_list, settings.trial_queries),
        max_sample_size,
    )
    return (
        sample_by_hash(
            rows,
            F.xxhash64(F.lit(settings.seed), "vec_id", "embedding"),
            sample_size,
            row_count,
        ).toArrow(),
        num_lists,
    )


def _assign_posting_lists(
    rows: DataFrame, assign_lists: Callable[[np.ndarray], list[list[int]]]
) -> DataFrame:
    def add_lists_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "lists", pa.array(assign_lists(_to_matrix(batch)), pa.list_(pa.int32()))
            )

    return materialize(
        map_batches(
            repartition_if_small(rows),
            add_lists_column,
            f"{rows.schema.toDDL()}, lists array<int>",
        ),
        "lists",
    )


def _calibrate_probes(
    index: DataFrame, graph: Broadcast, trial_queries: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the probe count and maximum distance ratio at which the trial queries reach the target recall."""

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _exact_knn(k, pa.table(batch), trial_queries).to_batches()

    # Every task has candidates for the same few queries; this lets it keep only k per query before the shuffle.
    ground_truth = _top_k_per_query(
        map_batches(index.drop("lists"), brute_force_search, CANDIDATE_SCHEMA), k
    )
    neighbour_lists = (
        index.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("lists"))
        .collect()
    )
    if not neighbour_lists:
        return 1, 1.0
    sq_distances = dict(
        zip(
            trial_queries["vec_id"].to_pylist(),
            squared_distances(_to_matrix(trial_queries), graph.value.centroids),
        )
    )
    ranks, ratios = [], []
    for query_id, _, list_ids in neighbour_lists:
        distances = np.sqrt(sq_distances[query_id])
        required_distance = distances[list_ids].min()
        min_distance = distances.min()
        ranks.append((distances <= required_distance).sum())
        ratios.append(required_distance / min_distance if min_distance else np.inf)
    # Split the allowed recall loss between the probe limit and the ratio limit.
    num_probes = int(np.quantile(ranks, 1 - 0.75 * (1 - recall), method="higher"))
    max_ratio = float(np.quantile(ratios, 1 - 0.25 * (1 - recall), method="higher"))
    trial_recall = np.mean(
        (np.array(ranks) <= num_probes) & (np.array(ratios) <= max_ratio)
    )
    log.info(
        "Reading up to %d lists within a ratio of %.3f gave a trial recall of %.3f",
        num_probes,
        max_ratio,
        trial_recall,
    )
    return num_probes, max_ratio


def _search_posting_lists(
    index: DataFrame, routed_queries: DataFrame, k: int
) -> DataFrame:
    """Cogroup each posting list's vectors and queries into bounded-size tiles and return the top ``k`` per query."""

    def explode_lists(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding", F.explode("lists").alias("list"))

    def count_splits(rows: DataFrame, count_col: str) -> DataFrame:
        return (
            explode_lists(rows)
            .groupBy("list")
            .agg(F.ceil(F.count("*") / TILE_ROWS).alias(count_col))
        )

    def hash_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "embedding"), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    # Small enough to broadcast: one row per posting list, and the sample size bounds the number of lists.
    tile_grid = materialize(
        count_splits(index, "rows").join(
            count_splits(routed_queries, "columns"), "list"
        ),
        "tiles",
    )

    def group_by_tile(
        rows: DataFrame, tile_row: Column, tile_column: Column
    ) -> GroupedData:
        tiled = (
            explode_lists(rows)
            .join(F.broadcast(tile_grid), "list")
            .withColumn("row", tile_row)
            .withColumn("column", tile_column)
        )
        return tiled.drop("rows", "columns").groupBy("list", "row", "column")

    cogrouped = group_by_tile(
        index, hash_salt("rows"), explode_salts("columns")
    ).cogroup(
        group_by_tile(routed_queries, explode_salts("rows"), hash_salt("columns"))
    )
    return _merge_candidates(
        cogrouped.applyInArrow(
            lambda rows, queries: _exact_knn(k, rows, queries), CANDIDATE_SCHEMA
        ),
        k,
    )


def _exact_knn(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Return the ``k`` nearest ids in ``rows`` for each query.

    Candidates are shortlisted with a matrix product, then rescored exactly from element-wise differences.
    """
    query_ids, neighbour_ids, scores = [], [], []
    if rows.num_rows and queries.num_rows:
        row_ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows)
        query_vectors = _to_matrix(queries)
        # Widen the shortlist, since the query's own row and duplicate ids may rank among the nearest.
        cutoff = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids) - 1)
        tolerance = 1e-12 * (
            np.square(vectors).sum(axis=1).max()
            + np.square(query_vectors).sum(axis=1).max()
        )
        approx_sq_distances = (
            row
            for block in blocks(query_vectors, len(vectors))
            for row in squared_distances(block, vectors)
        )
        for query_id, query, distances in zip(
            queries["vec_id"].to_pylist(), query_vectors, approx_sq_distances
        ):
            shortlist = np.flatnonzero(
                ~(distances > np.partition(distances, cutoff)[cutoff] + tolerance)
                & (row_ids != query_id)
            )
            exact_distances = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
            top_k: dict[int, float] = {}
            for score, vec_id in sorted(
                zip(exact_distances.tolist(), row_ids[shortlist].tolist())
            ):
                if len(top_k) < k:
                    top_k.setdefault(vec_id, score)
            query_ids += [query_id] * len(top_k)
            neighbour_ids += top_k
            scores += top_k.values()
    columns = (
        pa.array(query_ids, pa.int64()),
        pa.array(neighbour_ids, pa.int64()),
        pa.array(scores, pa.float64()),
    )
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return _top_k_per_query(deduplicated, k)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
