"""Exact top-k inner-product search over an impact-ordered index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch
from quayside.sources.tables import read_table

NEIGHBOURS = 20
SCALE = 64
#: Vectors of one block of the index, and queries that meet it together.
INDEX_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 16

#: Queries scored at once.
_QUERIES = 128
_SEGMENTS = 4


def impact_segments(vectors: np.ndarray, segments: int = _SEGMENTS) -> list[tuple[np.ndarray, np.ndarray]]:
    """The index: postings split by size of component, largest first.

    Each segment holds the components of its range (others are 0) and, for each vector,
    the norm of all components that later segments still bring.
    """
    size = np.abs(vectors)
    bounds = np.unique(np.quantile(size, np.linspace(0, 1, segments + 1)[1:-1]))[::-1] if size.size else []
    out, above = [], np.inf
    for bound in [*bounds, -1.0]:
        inside = (size > bound) & (size <= above)
        rest = np.where(size <= bound, vectors, 0)
        out.append((np.where(inside, vectors, 0), np.sqrt((rest * rest).sum(axis=1))))
        above = bound
    return out


def search(index: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, neighbours: int) -> np.ndarray:
    """A mask, queries by vectors, of all that may belong to the best ``neighbours``.

    Segments are added by descending impact. What later segments can add or take is at
    most the product of the two norms; a vector is out once so many others are sure to
    score higher. Scoring stops when few more are left than are asked for.
    """
    norms = np.sqrt((queries * queries).sum(axis=1))[:, None]
    scores = np.zeros((len(queries), len(index[0][1])))
    possible = np.ones(scores.shape, bool)
    if scores.shape[1] <= neighbours:
        return possible
    for postings, rest in index:
        scores += queries @ postings.T
        slack = norms * rest * (1 + 1e-9) + 1e-9 * np.abs(scores)
        sure = np.partition(scores - slack, -neighbours, axis=1)[:, -neighbours, None]
        possible = scores + slack >= sure
        if possible.sum() <= 4 * neighbours * len(queries):
            break
    return possible


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _search_cell(neighbours: int):
    def cell(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        if len(vectors) and len(queries):
            found, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
            rows, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
            query_rows, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            index = impact_segments(found.astype(np.float64))
            for at in range(0, len(asked), _QUERIES):
                some = asked[at:at + _QUERIES]
                q, v = np.nonzero(search(index, some.astype(np.float64), neighbours + 1))  # one may be the query itself
                scores = np.einsum("ij,ij->i", some[q], found[v])
                other = rows[v] != query_rows[at:at + _QUERIES][q]
                q, v, scores = q[other], v[other], scores[other]
                order = np.lexsort((ids[v], -scores, q))
                q, v, scores = q[order], v[order], scores[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = place < neighbours
                for column, values in zip(columns, (query_rows[at + q], query_ids[at + q], ids[v], scores), strict=True):
                    column.append(values[best])
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *column])
                         for name, column in zip(("query_row", "query_id", "vec_id", "score"), columns, strict=True)})

    return cell


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: each component as ``floor(scale * x)``, for vectors whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_vectors(embeddings: DataFrame, is_query: str = "vec_id % 20 = 0", neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its best scores among all other rows.

    The score is the inner product of the integer vectors; ties go to the smaller
    ``vec_id``. Null, empty or non-finite vectors and null ids take no part, and vectors
    are compared with those of equal length only. A repeated row is a query and a
    candidate of its own.

    Blocks of the index meet blocks of queries in a grid of tasks of fixed size. The best
    rows of each cell are merged by query.
    """
    scratch = Scratch(embeddings.sparkSession, "vector-search")
    vectors = scratch.save("vectors", integer_vectors(embeddings).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector", F.size("vector").alias("length")))
    sizes = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.expr(is_query)).alias("queries")).first()
    blocks, query_blocks = -(-sizes["all"] // INDEX_BLOCK) or 1, -(-sizes["queries"] // QUERY_BLOCK) or 1

    def dealt(count: int):
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ["length", "block", "query_block", "row", "vec_id", "vector"]
    stored = vectors.select("*", dealt(blocks).alias("block"), every(query_blocks).alias("query_block")).select(columns)
    asked = vectors.where(is_query).select("*", dealt(query_blocks).alias("query_block"), every(blocks).alias("block")).select(columns)
    cell = ["length", "block", "query_block"]
    found = stored.groupBy(cell).cogroup(asked.groupBy(cell)).applyInArrow(
        _search_cell(neighbours), "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    return nearest_vectors(read_table(spark, root, "embeddings"))
