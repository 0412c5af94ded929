"""Largest inner products by 2-stable projections, a kd-tree and a chi-square stopping test.

One more coordinate gives all vectors the same length, so the largest inner product is the smallest
distance. After a Gaussian projection to m dimensions, a squared distance is the true one times a
chi-square variable with m degrees of freedom. A query draws its projected neighbours from a
kd-tree, nearest leaf first, and verifies them on the original vectors. It stops at the projected
distance beyond which a vector nearer than its k-th best would lie only with a small probability
(Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean
space with a tiny index", 2014). The more the neighbours stand out from the rest, the earlier that
is.

The top levels of the tree are fitted on a sample and divide all vectors into *cells*; the lower
levels are built in the task that searches a cell. A query searches its home cell first, and is then
sent only to the cells whose boxes lie within its stopping radius. A cell with too many vectors or
queries is cut into tiles of bounded size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfdrift.llm.batches import sizes_to_offsets, places, run_starts
from shelfdrift.llm.kd_tree import KdTree
from shelfdrift.operators.joins import hint_shuffle_join
from shelfdrift.operators.ranking import top_n_per_group
from shelfdrift.operators.rows import across_tasks, empty_dataframe
from shelfdrift.sources.workspace import materialize

_ROUNDING_TOLERANCE = 1e-12
_PAIR_BATCH_SIZE = 1 << 18
_CACHE_BLOCK_VALUES = 1 << 15
_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class SearchSettings:
    """Each true neighbour is found with at least the probability ``confidence``.

    ``block_values`` bounds the numbers in a tile's vectors and in its queries. The cells, at most
    ``max_cells``, are fitted on about 32 sampled vectors each.
    """

    projections: int = 8
    confidence: float = 0.97
    leaf_size: int = 64
    block_values: int = 2_000_000
    max_cells: int = 16_384
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query never finds
    its own id, ties go to the smaller id, and fewer than ``k`` candidates are all returned.

    Rows without an id, and vectors that are null, empty, zero or hold a null or non-finite number,
    take no part. A repeated id counts once, with its greatest vector. A vector that is shorter than
    others ends in zeros. An empty table on either side gives an empty result.
    """
    # Of equal vectors, only the first ``k + 1`` can be among the k best of a query.
    vectors = materialize(
        top_n_per_group(_clean_vectors(vectors), ["vector"], ["id"], k + 1, "copy")
    )
    queries = materialize(_clean_vectors(queries))
    if queries.isEmpty() or vectors.isEmpty():
        return empty_dataframe(
            vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
        )
    width = (
        queries.select("vector")
        .union(vectors.select("vector"))
        .agg(F.max(F.size("vector")))
    )
    cells = _TreePartitioner(vectors.drop("copy"), width.first()[0], settings)

    def best(found: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            found, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    queries = materialize(
        queries.withColumn("cells", F.array(cells.placed("vector")["cell"]))
    )
    near = materialize(
        best(cells.search(queries.withColumn("floor", F.lit(-math.inf)), k))
    )
    floors = near.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    queries = queries.join(hint_shuffle_join(floors), "id", "left").fillna(
        {"floor": -math.inf}
    )
    others = F.array_except(cells.in_reach("vector", "floor"), "cells")
    further = cells.search(materialize(queries.withColumn("cells", others)), k)
    return best(near.drop("rank").union(further))


class Projection:
    """The map from vectors no longer than ``longest``, and from queries, to a few dimensions."""

    def __init__(self, width: int, longest: float, settings: SearchSettings) -> None:
        self.width, self.longest = width, longest
        shape = width + 1, settings.projections
        self._gaussian = np.random.default_rng(settings.seed).normal(size=shape)
        self._stretch = chi_square_quantile(settings.projections, settings.confidence)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """The points of vectors, each filled up to the same length."""
        scaled = vectors / self.longest
        filler = np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))
        return np.column_stack([filler, scaled]) @ self._gaussian

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """The points of queries, each scaled to that length."""
        return (
            queries
            @ self._gaussian[1:]
            / np.linalg.norm(queries, axis=1, keepdims=True)
        )

    def stopping_radii(self, lengths: np.ndarray, kth_scores: np.ndarray) -> np.ndarray:
        """The squared projected distance from which on the chi-square test holds for each query."""
        return self._stretch * (
            2 - 2 * kth_scores / (lengths * self.longest) + _ROUNDING_TOLERANCE
        )


class _TreePartitioner:
    """All vectors, divided by the top levels of the tree."""

    def __init__(
        self, vectors: DataFrame, width: int, settings: SearchSettings
    ) -> None:
        length = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        )
        count, longest = vectors.agg(F.count("*"), F.max(length)).first()
        self._projection = Projection(width, longest, settings)
        self._settings = settings
        self._tile_rows = max(1, settings.block_values // width)
        wanted = (
            min(math.ceil(count / self._tile_rows), settings.max_cells)
            * _SAMPLES_PER_PARTITION
        )
        sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(count)) < wanted)

        self._tree = KdTree(np.zeros((1, settings.projections)), _SAMPLES_PER_PARTITION)
        if count > self._tile_rows:
            sample = (
                sample.select("id", self.placed("vector")["point"])
                .toArrow()
                .sort_by("id")
            )
            points = _to_matrix(sample[1][:wanted], settings.projections)
            self._tree = KdTree(points, _SAMPLES_PER_PARTITION)
        placed = vectors.withColumn("at", self.placed("vector"))
        self._rows = materialize(placed.select("*", "at.cell"))
        axes = [F.col("at.point")[axis] for axis in range(settings.projections)]
        corners = F.array(*map(F.min, axes)).alias("low"), F.array(
            *map(F.max, axes)
        ).alias("high")
        slices = F.ceil(F.count("*") / self._tile_rows).alias("slices")
        self._cells = materialize(self._rows.groupBy("cell").agg(slices, *corners))
        boxes = self._cells.toArrow()
        corners = (
            _to_matrix(boxes[name], settings.projections) for name in ("low", "high")
        )
        self._tree.widen(boxes["cell"].to_numpy(), *corners)

    def placed(self, vector: str) -> Column:
        """A vector's ``point`` and its ``cell``, which is also its home as a query."""
        projection, tree = self._projection, self._tree

        @F.arrow_udf("point array<double>, cell long")
        def place(vectors: pa.Array) -> pa.Array:
            points = projection.of_vectors(_to_matrix(vectors, projection.width))
            bounds = np.arange(len(points) + 1) * points.shape[1]
            columns = pa.ListArray.from_arrays(
                bounds, points.ravel()
            ), tree.home_leaves(points)
            return pa.StructArray.from_arrays(columns, ["point", "cell"])

        return place(vector)

    def in_reach(self, query: str, floor: str) -> Column:
        """The cells in which a query may find something above a score."""
        projection, tree = self._projection, self._tree

        @F.arrow_udf("array<long>")
        def reach(vectors: pa.Array, floors: pa.Array) -> pa.Array:
            reached = []
            step = max(1, _PAIR_BATCH_SIZE // len(tree.leaves))
            for part in (
                slice(start, start + step) for start in range(0, len(vectors), step)
            ):
                queries = _to_matrix(vectors[part], projection.width)
                lengths = np.linalg.norm(queries, axis=1)
                radii = projection.stopping_radii(lengths, floors[part].to_numpy())
                who, cells, _ = tree.leaves_within(
                    projection.of_queries(queries), radii
                )
                bounds = sizes_to_offsets(np.bincount(who, minlength=len(queries)))
                reached.append(pa.ListArray.from_arrays(bounds, cells))
            return pa.concat_arrays(reached)

        return reach(query, floor)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """For each query and each of its ``cells``, the best vectors that reach its ``floor``."""
        projection = self._projection
        settings = self._settings

        def search_tile(tile: pa.Table) -> pa.Table:
            asked = tile.filter(pc.is_valid(tile["floor"]))
            held = tile.filter(pc.is_null(tile["floor"])).sort_by("id")
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            if asked.num_rows and held.num_rows:
                ours, theirs = (
                    _to_matrix(side["vector"], projection.width)
                    for side in (asked, held)
                )
                index = ProjectionIndex(
                    held["id"].to_numpy(), theirs, settings, projection
                )
                found = index.search(
                    asked["id"].to_numpy(), ours, k, asked["floor"].to_numpy()
                )
            return pa.table(found, ["query_id", "vec_id", "score"])

        def one_of(count: str) -> Column:
            return F.pmod(F.xxhash64("id", F.lit(count)), count)

        def all_of(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        visits = queries.withColumn("cell", F.explode("cells"))
        idle = queries.sparkSession.sparkContext.defaultParallelism // len(
            self._tree.leaves
        )
        blocks = F.greatest(F.ceil(F.count("*") / self._tile_rows), F.lit(idle)).alias(
            "blocks"
        )
        plan = F.broadcast(
            materialize(visits.groupBy("cell").agg(blocks).join(self._cells, "cell"))
        )
        row = "id", "vector", "cell"
        asked = visits.join(plan, "cell").select(
            *row, "floor", all_of("slices"), one_of("blocks")
        )
        held = self._rows.join(plan, "cell")
        held = held.select(*row, F.lit(None), one_of("slices"), all_of("blocks"))
        tiles = asked.union(held).toDF(*row, "floor", "slice", "block")
        tile = ("slice", "block")
        tiles = across_tasks(tiles, "cell", *tile).groupBy("cell", *tile)
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )


class ProjectionIndex:
    """One tile's vectors, in ascending order of id. ``verified`` counts the products computed."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        settings: SearchSettings,
        projection: Projection | None = None,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.verified = 0
        longest = np.linalg.norm(vectors, axis=1).max()
        self.projection = projection or Projection(vectors.shape[1], longest, settings)
        self.points = self.projection.of_vectors(vectors)
        self.tree = KdTree(self.points, settings.leaf_size)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> list[np.ndarray]:
        """The query ids, vector ids and scores of what is found, with no score below its floor."""
        floors = np.broadcast_to(floors, len(ids))
        step = max(
            1,
            _PAIR_BATCH_SIZE // max(len(self.tree.leaves), len(self.tree.leaves[0]), k),
        )
        parts = (slice(start, start + step) for start in range(0, len(ids), step))
        found = [
            _BatchSearch(self, ids[part], queries[part], floors[part], k).run()
            for part in parts
        ]
        return [np.concatenate(column) for column in zip(*found)]


class _BatchSearch:
    """Some queries' walk through one index, with the ``rows`` and ``scores`` of their k best."""

    def __init__(
        self,
        index: ProjectionIndex,
        ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> None:
        self.index = index
        self.ids = ids
        self.queries = queries
        self.lengths = np.linalg.norm(queries, axis=1)
        self.points = index.projection.of_queries(queries)
        self.rows = np.full((len(ids), k), -1)
        self.scores = np.repeat(np.nextafter(floors, -np.inf)[:, None], k, axis=1)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tree, points = self.index.tree, self.points
        home = tree.home_leaves(points)
        self._verify(np.arange(len(points)), home)
        who, leaves, gaps = tree.leaves_within(points, self._stopping_radii())
        turns = places(np.bincount(who))
        # The radii are tightened after 1, 2, 4, ... leaves, which keeps each step large.
        for start, stop in pairwise(
            [0, *(2**level for level in range(tree.depth + 1))]
        ):
            due = np.flatnonzero(
                (start <= turns) & (turns < stop) & (leaves != home[who])
            )
            due = due[gaps[due] <= self._stopping_radii()[who[due]]]
            if len(due):
                self._verify(who[due], leaves[due])
        query, place = np.nonzero(self.rows >= 0)
        return (
            self.ids[query],
            self.index.ids[self.rows[query, place]],
            self.scores[query, place],
        )

    def _stopping_radii(self) -> np.ndarray:
        return self.index.projection.stopping_radii(self.lengths, self.scores[:, -1])

    def _verify(self, who: np.ndarray, leaves: np.ndarray) -> None:
        """Compute the products with those vectors of the leaves that the test does not rule out."""
        index, order = self.index, np.argsort(leaves)
        who = who[order]
        leaves = leaves[order]
        radii = self._stopping_radii()
        bar = (
            self.scores[:, -1]
            - _ROUNDING_TOLERANCE * self.lengths * index.projection.longest
        )
        hopefuls = []
        for start, stop in pairwise([*run_starts(leaves), len(leaves)]):
            asking = who[start:stop]
            rows = index.tree.leaves[leaves[start]]
            ours = self.points[asking]
            theirs = index.points[rows]
            gaps = (
                np.vecdot(ours, ours)[:, None]
                + np.vecdot(theirs, theirs)
                - 2 * ours @ theirs.T
            )
            query, member = np.nonzero(gaps <= radii[asking, None])
            pairs = np.stack([asking[query], rows[member]])
            hopefuls.append(
                pairs.compress(self._products(*pairs) >= bar[pairs[0]], axis=1)
            )
        who, rows = np.concatenate(hopefuls, axis=1)
        others = self.ids[who] != index.ids[rows]
        self._keep_best(who[others], rows[others])

    def _products(self, who: np.ndarray, rows: np.ndarray) -> np.ndarray:
        products = np.empty(len(who))
        step = 1 + _CACHE_BLOCK_VALUES // self.queries.shape[1]
        for part in (slice(start, start + step) for start in range(0, len(who), step)):
            asked = self.queries.take(who[part], 0)
            held = self.index.vectors.take(rows[part], 0)
            products[part] = np.vecdot(asked, held)
        self.index.verified += len(who)
        return products

    def _keep_best(self, who: np.ndarray, rows: np.ndarray) -> None:
        """Scores are summed again in a fixed order, so that rounding never splits a tie."""
        count, k = self.rows.shape
        scores = np.zeros(len(who))
        for asked, held in zip(self.queries.T, self.index.vectors.T):
            scores += asked[who] * held[rows]
        who = np.append(who, np.repeat(np.arange(count), k))
        rows = np.append(rows, self.rows)
        scores = np.append(scores, self.scores)
        best = np.lexsort((rows, -scores, who))[places(np.bincount(who)) < k]
        self.rows, self.scores = rows[best].reshape(count, k), scores[best].reshape(
            count, k
        )


def chi_square_quantile(degrees: int, probability: float) -> float:
    """The value that a chi-square variable stays below with this probability, by bisection."""

    def below(value: float) -> float:
        shapes = (degrees / 2 + term for term in range(2 * int(value) + 50))
        logs = (
            s * math.log(value / 2) - value / 2 - math.lgamma(s + 1) for s in shapes
        )
        return sum(map(math.exp, logs))

    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    usable = rows.filter(finite & F.exists(vector, lambda value: value != 0))
    usable = usable.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return (
        usable.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    filled = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[filled] = pc.list_flatten(vectors).to_numpy()
    return matrix
