"""Whitening of embedding vectors, with each distinct vector fitted and transformed once.

Equal vectors are grouped first.  A group counts once, or as often as it has
rows.  Tasks multiply their centred vectors into partial covariances, which
Spark adds up; only sums of the vectors' own dimensions reach Spark's driver,
where the components are found.  Every distinct vector is then projected once,
and the rows fetch the result of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from feedlake.llm.tables import store

#: Groups with more than this share of the rows are few enough to be sent to every task.
LARGE_GROUP = 1 / 1000
#: Components whose variance is below this share of the greatest one count as having none.
NO_VARIANCE = 1e-12


def scaled_vector(vector: Column, scale: int) -> Column:
    """Components as whole numbers floor(scale * c); null for a null vector and for null or non-finite components."""
    usable = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of whole numbers; missing components are zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(column), width)
    full = np.zeros((len(column), width), np.int64)
    full[np.arange(width) < lengths[:, None]] = values
    return full


def _add_up(groups: DataFrame, width: int, partial, kind: str) -> list:
    """Sums over all tasks of the cells that ``partial`` returns for a batch's vectors and weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + partial(_matrix(batch.column(0), width), batch.column(1).to_numpy())
        if not isinstance(total, int):
            yield pa.record_batch([np.arange(len(total)), pa.array([str(v) for v in total])], ["cell", "part"])

    cells = groups.select("x", "weight").mapInArrow(run, "cell long, part string")
    return [r["v"] for r in cells.groupBy("cell").agg(F.sum(F.col("part").cast(kind)).alias("v")).orderBy("cell").collect()]


def _weighted_sums(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (x.astype(object) * weight.astype(object)[:, None]).sum(axis=0)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum of (n * x - sums)**2 over the dimensions of each vector, exact; None where it exceeds 64 bits."""
    most = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(abs(s) for s in sums.tolist())
    if most**2 * x.shape[1] < 1 << 63:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    return [d if d < 1 << 63 else None for d in exact]


def _identity_error(done: DataFrame, n: int, varies: list[bool]) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, over components with variance."""
    used = [i for i, v in enumerate(varies) if v]
    pairs = [(i, j) for i in used for j in used if i <= j]
    part, weight = (lambda i: F.col("whitened")[i]), F.col("weight")
    means = [F.sum(weight * part(i)).alias(f"m{i}") for i in used]
    sums = done.agg(F.lit(0).alias("none"), *means, *[F.sum(weight * part(i) * part(j)).alias(f"s{i}_{j}") for i, j in pairs]).first()
    return max((abs(sums[f"s{i}_{j}"] / n - sums[f"m{i}"] * sums[f"m{j}"] / n**2 - (i == j)) for i, j in pairs), default=0.0)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256, components: int = 4, by_rows: bool = False) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every usable vector and component.

    Vectors count as whole numbers floor(scale * c).  The fit takes each
    distinct vector once, or with ``by_rows`` once for every row that has it; ``n``
    is the number of vectors in the fit.  ``whitened`` is the centred vector's
    part along the component over the component's standard deviation,
    ``explained`` the component's share of all variance, ``deviation`` the exact sum of
    (n * x - S)**2 over all dimensions with the sums S of the fit (null beyond
    64 bits), and ``identity_error`` the largest entry of the whitened
    vectors' covariance less the identity.

    Rows with a null vector, or a null or non-finite component, are left out.
    A null or repeated key keeps a result for each of its rows.  Shorter
    vectors are filled up with zeros.  A component without variance has
    ``whitened`` and ``explained`` 0 and doesn't count for the error.  An empty table
    gives an empty result.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), scaled_vector(F.col(f"`{vector}`"), scale).alias("x")).where("x IS NOT NULL")
    # Two independent hashes of 64 bits stand for a vector where rows look up their group.
    name = [F.xxhash64("x").alias("h1"), F.xxhash64(F.lit(1), F.reverse("x")).alias("h2")]
    grouped = rows.groupBy("x").agg(F.count("*").alias("rows"))
    groups = store(grouped.select("x", (F.col("rows") if by_rows else F.lit(1).cast("long")).alias("weight"), "rows", *name), "vectors")
    size = groups.agg(F.max(F.size("x")).alias("width"), F.sum("weight").alias("n"), F.sum("rows").alias("rows")).first()
    width, n = size["width"] or 0, size["n"] or 0
    if not width:
        nothing = "0 AS component, 0L AS n, 0L AS deviation, 0D AS whitened, 0D AS explained, 0D AS identity_error"
        return rows.limit(0).selectExpr(f"key AS `{key}`", *nothing.split(", "))
    sums = np.array([int(v) for v in _add_up(groups, width, _weighted_sums, "decimal(38,0)")], object)
    mean = np.array([s / n for s in sums], float)

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * weight[:, None]).T @ centred).ravel()

    covariance = np.array(_add_up(groups, width, products, "double")).reshape(width, width) / n
    variances, directions = np.linalg.eigh(covariance)
    top = np.argsort(-variances, kind="stable")[:components]
    varies = variances[top] > NO_VARIANCE * max(variances.max(), 1e-300)
    spread = np.sqrt(np.where(varies, variances[top], 1))
    factor = np.where(varies, directions[:, top] / spread, 0)
    explained = np.where(varies, variances[top] / max(np.trace(covariance), 1e-300), 0).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0), width)
            parts = pa.array(list((x - mean) @ factor), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(_deviations(x, n, sums), pa.int64()), parts], names=form.names)

    form = groups.drop("x").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    done = store(groups.mapInArrow(project, form), "whitened")
    error = _identity_error(done, n, varies.tolist())

    # Few groups can be large; the rows of all others meet theirs in a shuffle without a hot key.
    result = done.select("h1", "h2", "deviation", "whitened", (F.col("rows") > LARGE_GROUP * size["rows"]).alias("large"))
    named = rows.select("key", *name)
    tried = named.join(F.broadcast(result.where("large")), ["h1", "h2"], "left")
    rest = tried.where("large IS NULL").select("key", "h1", "h2").join(result.where("NOT large"), ["h1", "h2"])
    both = tried.where("large").select("key", "deviation", "whitened").unionByName(rest.select("key", "deviation", "whitened"))
    return both.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(e) for e in explained]), "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
