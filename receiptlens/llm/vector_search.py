"""Exact top-k search by inner product, with branch and bound over vertical blocks.

Vectors are kept by dimension. Scores grow one block of dimensions at a time;
what the remaining dimensions can still add is at most the product of both
vectors' remaining lengths (Cauchy-Schwarz). Candidates that cannot reach the
k-th best score any more are dropped, so later blocks read fewer of them.

Components become whole numbers, floor(scale * x), and scores are exact while
they fit in 64 bits. Rows with a null id, a null vector or a null or non-finite
component take no part. Vectors of different lengths are not compared. Rows
that repeat an id count once, with the best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.text import read_table

SCALE, BEST = 1024, 10
#: Vectors in a block of candidates and of queries, and dimensions in a vertical block.
CANDIDATES, QUERIES, DIMENSIONS = 4096, 256, 16
QUERY_STEP = 100


def pack_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors: dim, ids, and the whole numbers stored dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def block(dim: int) -> pa.RecordBatch:
            ids, rows = waiting.pop(dim)
            values = np.ascontiguousarray(np.array(rows, np.int64).reshape(len(ids), dim).T)
            return pa.RecordBatch.from_pydict(
                {"dim": [dim], "ids": [np.array(ids, np.int64).tobytes()], "numbers": [values.tobytes()]}
            )

        for batch in batches:
            for number, vector in zip(batch["id"].to_pylist(), batch["vector"]):
                values = np.floor(SCALE * np.array(vector.values, np.float64))
                if not np.isfinite(values).all():
                    continue
                ids, rows = waiting.setdefault(len(values), ([], []))
                ids.append(number)
                rows.append(values)
                if len(ids) == size:
                    yield block(len(values))
        for dim in list(waiting):
            yield block(dim)

    usable = vectors.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    return usable.mapInArrow(pack, "dim long, ids binary, numbers binary")


def remaining_lengths(numbers: np.ndarray) -> list[np.ndarray]:
    """Length of each vector's part after every vertical block."""
    squares = np.square(numbers.astype(np.float64))
    ends = range(DIMENSIONS, len(numbers) + DIMENSIONS, DIMENSIONS)
    return [np.sqrt(squares[end:].sum(axis=0)) * (1 + 1e-9) for end in ends]


def kth_best(scores: np.ndarray, owners: np.ndarray | None, k: int) -> float:
    """The k-th best score, counting only the best one of each owner; the least if there are fewer owners."""
    if owners is not None:
        order = np.lexsort((-scores, owners))
        scores = scores[order][np.diff(owners[order], prepend=-1) != 0]
    return np.partition(scores, -k)[-k] if len(scores) > k else scores.min()


def best_matches(
    query: np.ndarray,
    rests: list[float],
    numbers: np.ndarray,
    lengths: list[np.ndarray],
    owners: np.ndarray | None,
    k: int,
):
    """Positions and scores of all candidates that may be among the k best, ties included.

    ``owners`` numbers the ids of the candidates if some repeat; an id then takes one of the k places.
    """
    alive = np.arange(numbers.shape[1])
    scores = np.zeros(len(alive), numbers.dtype)
    for block, rest in enumerate(rests):
        part = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
        columns = numbers[part] if len(alive) == numbers.shape[1] else numbers[part][:, alive]
        scores = scores + query[part] @ columns
        if len(alive) > k:
            slack = rest * lengths[block][alive]
            least = kth_best(scores - slack, None if owners is None else owners[alive], k)
            stays = scores + slack >= least
            alive, scores = alive[stays], scores[stays]
    return alive, scores


def search(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors.

    Both inputs have ``id`` and ``vector``. The stated queries meet all vectors
    block by block, and every pair of blocks passes on only the k best ids per query.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["dim"] != row["query_dim"]:
                    continue
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                numbers = np.frombuffer(row["numbers"], np.int64).reshape(-1, len(ids))
                queries_ = np.frombuffer(row["query_numbers"], np.int64).reshape(-1, len(asked))
                largest = float(np.abs(numbers).max(initial=0)) * float(np.abs(queries_).max(initial=0)) * len(numbers)
                kind = np.float64 if largest < 2**53 else np.int64
                numbers, queries_ = numbers.astype(kind), queries_.astype(kind)
                lengths, rests = remaining_lengths(numbers), remaining_lengths(queries_)
                different, owners = np.unique(ids, return_inverse=True)
                owners = owners if len(different) < len(ids) else None
                found = []
                for place, query_id in enumerate(asked):
                    # One more than k, since the query itself may be among them.
                    rest = [r[place] for r in rests]
                    at, scores = best_matches(queries_[:, place], rest, numbers, lengths, owners, k + 1)
                    other = ids[at] != query_id
                    at, scores = ids[at][other], scores[other].astype(np.int64)
                    order = np.lexsort((at, -scores))
                    top = order[np.sort(np.unique(at[order], return_index=True)[1])[:k]]
                    found.append((np.full(len(top), query_id), at[top], scores[top]))
                columns = [np.concatenate(column) for column in zip(*found)]
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), columns)))

    blocks = pack_vectors(vectors, CANDIDATES)
    asked = pack_vectors(queries, QUERIES).toDF("query_dim", "query_ids", "query_numbers")
    found = blocks.crossJoin(asked).mapInArrow(compare, "query_id long, vec_id long, score long")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_nth(column: str, step: int) -> Column:
    return F.col(column) % step == 0


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    return search(vectors, vectors.where(every_nth("id", QUERY_STEP)))
