"""Near-duplicate embeddings by an inverted file with product-quantised residuals.

Vectors of one label link when their cosine is high enough.  Each vector lies
in the inverted list of its nearest coarse centre, as a few code bytes for
what is left after that centre.  A vector searches every list that a close
enough partner could lie in: those whose border with its own list is within
reach.  There, table look-ups give distances to all codes; a partner that
could still qualify, given its known coding error, is confirmed by the exact
cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.storage import saved, small_keys

# Vectors that train the centres and codes, vectors aimed at per list, most lists, parts of a code.
SAMPLE = 20_000
LIST_SIZE = 1000
MOST_LISTS = 4096
PARTS = 8

# Most vectors of a list, or searching it, that one task compares at a time.
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([((centres**2).sum(1) - 2 * part @ centres.T).argmin(1) for part in np.array_split(x, len(x) // 4096 + 1)])


def _centres(x: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """``k`` cluster centres of the rows of ``x``."""
    chosen = np.random.default_rng(0).permutation(len(x))[:k]
    centres = x[chosen].copy()
    for _ in range(turns):
        home = _nearest(x, centres)
        sums, counts = np.zeros_like(centres), np.bincount(home, minlength=len(centres))
        np.add.at(sums, home, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _codes(rest: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Code of each residual and the length of its coding error."""
    parts = np.array_split(rest, len(books), axis=1)
    codes = np.stack([_nearest(p, b) for p, b in zip(parts, books, strict=True)], axis=1)
    decoded = np.concatenate([b[c] for b, c in zip(books, codes.T, strict=True)], axis=1)
    return codes.astype(np.uint8), np.linalg.norm(rest - decoded, axis=1)


def _view(x: np.ndarray, d: int) -> np.ndarray:
    """The first ``d`` components of each row, filled up with zeros: no two rows are farther apart in it than they are."""
    return x[:, :d] if x.shape[1] >= d else np.pad(x, ((0, 0), (0, d - x.shape[1])))


def _local_classes(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that hold together what ``near`` connects between ``left`` and ``right``, one per vector at most."""
    low = np.iinfo(np.int64).max
    own, other = left.copy(), np.where(near.any(0), right, low)
    while True:
        other_next = np.minimum(other, np.where(near, own[:, None], low).min(0, initial=low))
        own_next = np.minimum(own, np.where(near, other_next[None, :], low).min(1, initial=low))
        if (own_next == own).all() and (other_next == other).all():
            break
        own, other = own_next, other_next
    yield from zip(left[near.any(1)].tolist(), own[near.any(1)].tolist(), strict=True)
    yield from zip(right[near.any(0)].tolist(), other[near.any(0)].tolist(), strict=True)


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", sample: int = SAMPLE
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Returns ``vec_id`` (a whole number), ``n_links``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).
    Vectors with null label, of length zero, null or with null or non-finite
    components link with nothing, and vectors of different dimensions have no
    cosine.  At most ``sample`` vectors of the commonest dimension train the
    index; all vectors are indexed, those of other dimensions by as many
    components, and all search it.  Ids must be unique.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    sound = F.col("label").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists("v", lambda x: x != 0), F.lit(False))
    usable = rows.where(sound)
    sizes = usable.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    if sizes is None:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    d = sizes["d"]
    drawn = usable.where(F.size("v") == d).orderBy(F.xxhash64("id")).limit(sample).select("v").toArrow().to_pandas()["v"]
    x = np.array(drawn.tolist())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = _centres(x, int(np.clip(sizes["n"] // LIST_SIZE, 1, min(MOST_LISTS, len(x)))))
    rest = x - centres[_nearest(x, centres)]
    books = [_centres(p, min(256, len(p)), 5) for p in np.array_split(rest, min(PARTS, x.shape[1]), axis=1)]
    index = spark.sparkContext.broadcast((centres, books))
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 512 else None

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector once in its own list, and once for every list it searches."""
        centres, books = index.value
        for size, part in ((size, rows) for rows in parts for size, rows in rows.groupby(rows["v"].str.len())):
            for at in range(0, len(part), 1024):
                own = part.iloc[at : at + 1024]
                whole = np.array(own["v"].tolist())
                whole /= np.linalg.norm(whole, axis=1, keepdims=True)
                x = _view(whole, d)
                away = (x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T
                home = away.argmin(1)
                codes, error = _codes(x - centres[home], books)
                between = gaps[home] if gaps is not None else np.stack([np.linalg.norm(centres - centres[h], axis=1) for h in home])
                who, where = np.nonzero(away - away[np.arange(len(x)), home][:, None] <= 2 * reach * between + 1e-9)
                packed = [v.tobytes() for v in whole]
                lists = {"id": own["id"].to_numpy(), "label": own["label"].to_numpy(), "size": np.full(len(own), size), "list": home, "home": True, "v": packed, "code": [c.tobytes() for c in codes], "error": error}
                yield pd.DataFrame(lists)
                yield pd.DataFrame({k: np.asarray(v, object)[who] if k == "v" else np.asarray(v)[who] for k, v in lists.items() if k in ("id", "label", "size", "v")} | {"list": where, "home": False, "code": b"", "error": 0.0})

    kind = vectors.schema[label].dataType.simpleString()
    placed = saved(usable.mapInPandas(place, f"id long, label {kind}, size int, list int, home boolean, v binary, code binary, error double"), "placed")
    # Long lists are cut into blocks, and so are the vectors that search them; every pair of blocks is one group.
    counts = placed.groupBy("label", "size", "list").agg(
        *[F.ceil(F.count(F.when(F.col("home") == side, 1)) / BLOCK).alias(name) for side, name in ((True, "held"), (False, "asking"))]
    )
    blocks = placed.join(small_keys(saved(counts, "lists")), ["label", "size", "list"]).where("held > 0 and asking > 0")
    slot = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    held = blocks.where("home").withColumn("a", slot("held")).withColumn("b", F.explode(every("asking")))
    asking = blocks.where("not home").withColumn("b", slot("asking")).withColumn("a", F.explode(every("held")))

    def compare(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(held) and len(asking):
            centres, books = index.value
            y = np.frombuffer(b"".join(held["v"])).reshape(len(held), -1)
            codes = np.frombuffer(b"".join(held["code"]), np.uint8).reshape(len(held), -1)
            ids, limit = held["id"].to_numpy(), (reach + held["error"].to_numpy()) ** 2 + 1e-9
            for at in range(0, len(asking), 512):
                part = asking.iloc[at : at + 512]
                x = np.frombuffer(b"".join(part["v"])).reshape(len(part), -1)
                rest = np.array_split(_view(x, d) - centres[held["list"].iloc[0]], len(books), axis=1)
                far = np.zeros((len(part), len(held)))
                for r, book, code in zip(rest, books, codes.T, strict=True):
                    far += ((r**2).sum(1)[:, None] + (book**2).sum(1) - 2 * r @ book.T)[:, code]
                own = part["id"].to_numpy()
                who, whom = np.nonzero((far <= limit) & (own[:, None] != ids))
                near = np.zeros(far.shape, bool)
                for k in range(0, len(who), 1 << 16):
                    a, b = who[k : k + (1 << 16)], whom[k : k + (1 << 16)]
                    near[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
                out += zip(own.tolist(), own.tolist(), near.sum(1).tolist(), strict=True)
                out += ((a, b, 0) for a, b in _local_classes(near, own, ids))
        return pd.DataFrame(out, columns=["a", "b", "n"])

    keys = ["label", "size", "list", "a", "b"]
    columns = [*keys, "id", "v", "code", "error"]
    # Fresh columns: both sides come from one table.
    asking = asking.select(*columns).toDF(*(f"q_{c}" for c in columns)).toDF(*columns)
    found = held.select(*columns).groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(compare, "a long, b long, n long")
    found = saved(found, "links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(found.where("a != b")).withColumnRenamed("node", "id")
    result = rows.select("id").join(links, "id", "left").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return result.select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"),
    )
