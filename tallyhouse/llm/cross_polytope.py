"""Nearest neighbours by inner product with cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, turns a vector;
its hash is the signed axis it then lies closest to. Several rotations give several tables.
A query looks into the buckets of its nearest few axes in each table, and every vector
found there is ranked by its exact inner product.

How many axes a table has, and how many of them a query must look at, depends on the vectors:
those of a crowded topic share an axis, random ones in many dimensions are nearly at right
angles. Both numbers are therefore fitted for each dimension of vectors, on a bounded sample
whose true neighbours are known, to the least work that finds the wanted share of them. Long vectors, which
win by inner product whatever their direction, are part of that sample.

Equal vectors are searched once. Crowded buckets are split into blocks that are searched apart, and
nothing is left out of a block. A query that finds fewer neighbours than asked searches all buckets
of one table, which hold every vector.

Rows whose vector is null, empty, zero or has a null or non-finite component take no part.
Vectors are compared with those of their own dimension. A repeated id counts once, with the
smallest of its vectors. Only the named columns are used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.stored import stored

#: Rotations, and the share of true neighbours that the fitted axes must find.
TABLES, RECALL = 20, 0.96
#: Vectors of each dimension that the fit looks at, about, and those of them that ask.
SAMPLE, SAMPLE_QUERIES = 2_000, 500
#: Fewest coordinates whose axes make buckets, if vectors have as many.
LEAST_COORDINATES = 64
#: Looking at one more axis takes about the time of comparing this many vectors.
PROBE_COST = 50
#: Vectors and queries that one task compares at once, and queries whose scores it holds.
BLOCK_VECTORS, BLOCK_QUERIES, SCORED_QUERIES = 20_000, 5_000, 250


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pair = x.reshape(rows, -1, 2, step)
        x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Turn the rows of ``x``, padded to a power of two, by the pseudo-rotation of a table."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for flips in np.random.default_rng(table).choice([-1.0, 1.0], size=(3, width)):
        x = hadamard(x * flips) / np.sqrt(width)
    return x


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The signed axes each row is closest to, nearest first: 2 * axis, plus 1 if negative."""
    signed = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _usable(vector: Column) -> Column:
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(number, lambda v: v != 0), F.lit(False))


def _fit_axes(count: int, tables: int):
    """A function that fits coordinates and probes to a sample of vectors of one dimension."""

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("draw")
        x, total = np.stack(sample["vector"].to_numpy()), int(sample["total"].iloc[0])
        x = x / np.abs(x).max()
        asking = np.arange(min(len(x), SAMPLE_QUERIES))
        scores = x[asking] @ x.T
        scores[asking, asking] = -np.inf
        # The same share of the sample as the neighbours are of all vectors.
        wanted = min(len(x) - 1, -(-count * len(x) // total))
        near = np.argsort(-scores, axis=1, kind="stable")[:, :wanted]
        x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
        needed: dict[int, np.ndarray] = {}
        for table in range(tables):
            turned = rotate(x, table)
            coordinates = min(LEAST_COORDINATES, turned.shape[1])
            while coordinates <= turned.shape[1]:
                home = nearest_axes(turned[:, :coordinates], 1)[:, 0]
                place = np.argsort(nearest_axes(turned[asking, :coordinates], 2 * coordinates), axis=1)
                probes = np.take_along_axis(place, home[near], axis=1) + 1
                needed[coordinates] = np.minimum(needed.get(coordinates, probes), probes)
                coordinates *= 2
        fitted = {c: int(np.quantile(probes, RECALL, method="higher")) if probes.size else 1
                  for c, probes in needed.items()}
        best = min(fitted, key=lambda c: fitted[c] * (total / (2 * c) + PROBE_COST))
        return pd.DataFrame({"size": sample["size"].iloc[:1], "coordinates": best, "probes": fitted[best]})

    return fit


def fit_axes(vectors: DataFrame, count: int, tables: int = TABLES) -> DataFrame:
    """``coordinates`` and ``probes`` for each ``size`` of the vectors in ``uid``, ``vector``."""
    sized = vectors.select("uid", "vector", F.size("vector").alias("size"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "uid"), 11) / F.lit(float(1 << 53))
    sample = (sized.join(sized.groupBy("size").agg(F.count(F.lit(1)).alias("total")), "size")
              .withColumn("draw", draw).where(F.col("draw") * F.col("total") < SAMPLE))
    return sample.groupBy("size").applyInPandas(_fit_axes(count, tables), "size int, coordinates int, probes int")


def _addresses(vectors: DataFrame, tables: int, probes: str | int) -> DataFrame:
    """A row for each table and nearest axis of each vector; ``probes`` is a column's name or a number."""

    def address(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("uid", "vector", "size", "table", "axis")}
        sizes = np.array(columns["size"])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            x = np.array([columns["vector"][n] for n in own])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            coordinates, looks = columns["coordinates"][own[0]], columns["looks"][own[0]]
            for table in range(tables):
                axes = nearest_axes(rotate(x, table)[:, :coordinates], looks)
                for n, found in zip(own.tolist(), axes.tolist()):
                    out["uid"] += [columns["uid"][n]] * len(found)
                    out["vector"] += [columns["vector"][n]] * len(found)
                    out["size"] += [int(size)] * len(found)
                    out["table"] += [table] * len(found)
                    out["axis"] += found
        return out

    looks = F.col(probes) if isinstance(probes, str) else F.lit(probes)
    return map_columns(vectors.select("uid", "vector", "size", "coordinates", looks.alias("looks")), address,
                       "uid long, vector array<double>, size int, table int, axis int", rows=64)


def _search(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The best ``count`` vectors of each block for each query that looks into it."""
    bucket = ["size", "table", "axis"]
    rows = F.count(F.lit(1))
    blocks = (index.groupBy(bucket).agg(F.ceil(rows / BLOCK_VECTORS).alias("parts"))
              .join(queries.groupBy(bucket).agg(F.ceil(rows / BLOCK_QUERIES).alias("query_parts")), bucket))
    blocks = stored(blocks, "ann-blocks")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one part of its own side and meets every part of the other."""
        return (rows.join(blocks, bucket).withColumn(own, F.pmod(F.xxhash64("uid"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other).cast("int") - 1)))
                .select(*bucket, F.col("parts").cast("int"), F.col("query_parts").cast("int"), "uid", "vector"))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query": [], "uid": [], "score": []})
        vectors = vectors.sort_values("uid")
        uids = vectors["uid"].to_numpy()
        asking, held = np.stack(queries["vector"].to_numpy()), np.stack(vectors["vector"].to_numpy()).T
        keep = min(count, len(uids))
        found, best = [], []
        for start in range(0, len(asking), SCORED_QUERIES):
            for row in asking[start:start + SCORED_QUERIES] @ held:
                # All that reach the last kept score, so that ties are settled by id.
                near = np.flatnonzero(row >= np.partition(row, len(row) - keep)[len(row) - keep])
                near = near[np.argsort(-row[near], kind="stable")][:keep]
                found.append(uids[near])
                best.append(row[near])
        return pd.DataFrame({"query": np.repeat(queries["uid"].to_numpy(), keep), "uid": np.concatenate(found),
                             "score": np.concatenate(best)})

    key = [*bucket, "parts", "query_parts"]
    found = (spread(queries, "query_parts", "parts").groupBy(key)
             .cogroup(spread(index, "parts", "query_parts").groupBy(key))
             .applyInPandas(compare, "query long, uid long, score double"))
    # One vector may be found in several tables.
    return found.groupBy("query", "uid").agg(F.max("score").alias("score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, key: str = "vec_id",
                       vector: str = "embedding", tables: int = TABLES) -> DataFrame:
    """The nearest ``count`` other rows of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearest first by inner product in double precision, ties to the smaller id.
    """
    rows = (vectors.where(_usable(F.col(vector)) & F.col(key).isNotNull())
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.col(vector).cast("array<double>")).alias("vector"),
                                                              F.max(is_query).alias("asks")))
    # Equal vectors are one: it keeps as many ids as any query can be given, and its own.
    same = Window.partitionBy("vector").orderBy("id")
    rows = stored(rows, "ann-rows")
    unique = stored(
        rows.withColumn("at", F.row_number().over(same)).where(F.col("at") <= count + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("uid", F.col("ids")[0]), "ann-vectors")
    asked = stored(rows.where("asks").select(F.col("id").alias("query_id"), "vector")
                   .join(unique.select("vector", "uid"), "vector").select("query_id", "uid"), "ann-queries")
    fitted = stored(fit_axes(unique, count, tables), "ann-axes")
    sized = unique.select("uid", "vector", F.size("vector").alias("size")).join(fitted, "size")
    queries = sized.join(asked.select("uid").distinct(), "uid", "left_semi")
    index = stored(_addresses(sized, tables, 1), "ann-index")
    found = stored(_search(index, stored(_addresses(queries, tables, "probes"), "ann-probes"), count + 1), "ann-found")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def ranked(pairs: DataFrame) -> DataFrame:
        """Ids by query vector, nearest first: one more than asked, as a query may find itself."""
        top = Window.partitionBy("query").orderBy(F.desc("score"), "uid")
        return (pairs.withColumn("at", F.row_number().over(top)).where(F.col("at") <= count + 1)
                .join(unique.select("uid", "ids"), "uid")
                .select("query", "score", F.explode("ids").alias("id"))
                .withColumn("at", F.row_number().over(best)).where(F.col("at") <= count + 1)
                .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("at", "id", "score"))).alias("near")))

    near = stored(ranked(found), "ann-near")
    few = stored(queries.join(near.where(F.size("near") > count), F.col("uid") == F.col("query"), "left_anti"), "ann-few")
    if not few.isEmpty():
        everywhere = few.withColumn("probes", 2 * F.col("coordinates"))
        whole = _search(index.where(F.col("table") == 0), _addresses(everywhere, 1, "probes"), count + 1)
        near = near.join(few, F.col("uid") == F.col("query"), "left_anti").unionByName(ranked(whole))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, count)
    return (asked.join(near, F.col("uid") == F.col("query"))
            .select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), "found.score"))
