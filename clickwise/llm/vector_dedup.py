"""Near duplicates among embeddings, found by product quantisation and confirmed by exact cosines.

Vectors of length 1 go to the inverted list of their nearest centre; what remains of them is written as one code for each
subspace. A vector also searches the lists whose border it lies close to. In a list, tables of distances between the searching
vector and every code add up to an estimate for each member, which is off by no more than the member's own coding error. Pairs
that can be close enough are then compared by their exact cosine.

Copies of a vector are searched for once. Lists are split into blocks, a task for every two of them, so a list with a
large share of all vectors is spread. Only link counts and a spanning forest leave a task, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import components
from clickwise.llm.ngram_join import smallest_reachable
from clickwise.llm.tasks import prepare
from clickwise.session import materialize, stored

COSINE = 0.9
SAMPLE = 50_000  # vectors that the lists and codes are fitted on
LIST_ROWS = 1000
MOST_LISTS = 4096
SUBSPACES = 8
CODES = 256
TURNS = 6
# A vector's neighbour lies in a random direction. Lists are searched whose border is within so many standard deviations of
# its distance. Since either of a pair can find the other, few pairs are missed even if their cosine is just enough.
REACH = 1.5
BLOCK = 1000  # vectors of a list compared with as many others in one task
PAIRS = 1 << 16  # compared exactly at once


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    lengths = (centres ** 2).sum(1)
    return np.concatenate([np.argmin(lengths - 2 * points[k:k + 1000] @ centres.T, axis=1) for k in range(0, len(points), 1000)])


def fit_centres(points: np.ndarray, count: int) -> np.ndarray:
    """k-means, started from the first points; they come in random order."""
    centres = points[:count].copy()
    for _ in range(TURNS):
        near = nearest(points, centres)
        order = np.argsort(near, kind="stable")
        used, first, sizes = np.unique(near[order], return_index=True, return_counts=True)
        centres[used] = np.add.reduceat(points[order], first) / sizes[:, None]
    return centres


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors scaled to length 1, with zeros after the shorter ones."""
    rows = np.zeros((len(vectors), width))
    for k, vector in enumerate(vectors):
        rows[k, :len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, initial=1e-300, keepdims=True)  # squares of very large or small values don't fit
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


class Quantizer(NamedTuple):
    """Centres of the lists, and of the codes in each subspace; a few MB at most."""

    lists: np.ndarray
    codes: np.ndarray  # subspace, code, value

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Quantizer:
        centres = fit_centres(points, lists)
        rests = (points - centres[nearest(points, centres)]).reshape(len(points), SUBSPACES, -1)
        return cls(centres, np.stack([fit_centres(rests[:, k], CODES) for k in range(SUBSPACES)]))

    def place(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each point's own list, and the others whose border is not further than ``reach``."""
        lengths = (self.lists ** 2).sum(1)
        distances = lengths - 2 * points @ self.lists.T
        home = distances.argmin(axis=1)
        apart = np.sqrt(np.maximum(lengths[home][:, None] + lengths - 2 * self.lists[home] @ self.lists.T, 0))
        close = distances - distances.min(axis=1, keepdims=True) <= 2 * reach * apart
        close[np.arange(len(home)), home] = False
        return home, [np.flatnonzero(row) for row in close]

    def encode(self, rests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what remains of points after their centres, and how far off the codes are."""
        parts = rests.reshape(len(rests), SUBSPACES, -1)
        codes = np.stack([nearest(parts[:, k], self.codes[k]) for k in range(SUBSPACES)], axis=1)
        return codes, np.sqrt(((parts - self.codes[np.arange(SUBSPACES), codes]) ** 2).sum(axis=(1, 2)))

    def close_pairs(self, centre: np.ndarray, members: np.ndarray, others: np.ndarray, distance: float) -> Iterator[np.ndarray]:
        """Pairs (member, other) that may lie within ``distance``, by tables of each other vector's distances to all codes."""
        codes, error = self.encode(members - centre)
        parts = (others - centre).reshape(len(others), SUBSPACES, -1)
        tables = [((parts[:, k, None] - self.codes[k]) ** 2).sum(axis=2).T for k in range(SUBSPACES)]
        limit = (distance + error) ** 2 + 1e-9
        for first in range(0, len(members), 100):
            rows = codes[first:first + 100]
            estimate = sum(table[rows[:, k]] for k, table in enumerate(tables))
            found = np.argwhere(estimate <= limit[first:first + 100, None])
            found[:, 0] += first
            yield from np.array_split(found, 1 + len(found) // PAIRS)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id``, and ``kept``.

    Vectors link when their cosine, in double precision, is at least ``cosine`` (above 0). ``n_links`` counts the vectors linked
    directly, ``component_id`` is the smallest id that links lead to, and ``kept`` tells whether that is the vector's own. Of links
    just above the limit a few in a thousand may be missed; none is below it. Null, empty and zero vectors and those with null, NaN or
    infinite values link with nothing, and shorter vectors count as if zeros followed. Ids are integers; a row
    with a null id stays alone, and rows that repeat an id count as copies. Other columns are ignored.
    """
    prepare(vectors.sparkSession)
    context = vectors.sparkSession.sparkContext
    value = F.col(vector_col).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.col(id_col).isNotNull() & ~bad & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(valid, F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("set_id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = stored(rows.filter("vector IS NOT NULL").groupBy("set_id", "vector").agg(
        F.min("id").alias("root"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, longest = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = -(-(longest or 1) // SUBSPACES) * SUBSPACES
    sample = classes.select(F.hash("set_id").alias("at"), "vector").orderBy("at").limit(SAMPLE).toPandas()["vector"]
    points = unit_rows(sample, width) if len(sample) else np.zeros((1, width))
    model = context.broadcast(tuple(Quantizer.fit(points, min(MOST_LISTS, 1 + total // LIST_ROWS))))
    distance = float(np.sqrt(2 - 2 * cosine))
    reach = distance * min(1.0, REACH / np.sqrt(width))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quantizer = Quantizer(*model.value)
        for batch in batches:
            home, others = quantizer.place(unit_rows(batch["vector"], width), reach)
            yield batch[["set_id"]].assign(home=home, others=others)

    homes = stored(classes.select("set_id", "vector").mapInPandas(placed, "set_id bigint, home int, others array<int>"), "lists")
    searched = homes.select("set_id", "home", "others", F.explode(F.concat(F.array("home"), "others")).alias("list"))
    searched = searched.withColumn("member", F.col("list") == F.col("home"))
    blocks = searched.groupBy("list").agg(F.ceil(F.count_if("member") / BLOCK).cast("int").alias("own_blocks"),
                                          F.ceil(F.count_if(~F.col("member")) / BLOCK).cast("int").alias("other_blocks"))
    # Members meet each other and all who search the list; those who search it from outside meet in other lists.
    deal = lambda count: F.pmod(F.xxhash64("set_id"), F.greatest(count, F.lit(1))).cast("int")
    own = F.when(F.col("member"), deal("own_blocks")).otherwise(F.col("own_blocks") + deal("other_blocks"))
    last = F.when(F.col("member"), F.col("own_blocks") + F.col("other_blocks")).otherwise(F.col("own_blocks")) - 1
    tasks = (searched.join(blocks.filter("own_blocks > 0"), "list").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .join(classes.select("set_id", "vector", "copies"), "set_id")
             .select("list", "i", "j", "own", "member", "home", "others", "set_id", "copies", "vector"))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        quantizer, here = Quantizer(*model.value), batch["list"].iat[0]
        points, own, home, ids, copies = unit_rows(batch["vector"], width), *(batch[c].to_numpy() for c in ("own", "home", "set_id", "copies"))
        searches = np.zeros((len(batch), len(quantizer.lists)), bool)
        for k, others in enumerate(batch["others"]):
            searches[k, others] = True
        members, others = (np.flatnonzero(own == batch[c].iat[0]) for c in ("i", "j"))
        links = np.zeros((len(batch), len(batch)), bool)
        for pairs in quantizer.close_pairs(quantizer.lists[here], points[members], points[others], distance):
            a, b = members[pairs[:, 0]], others[pairs[:, 1]]
            near = (points[a] * points[b]).sum(axis=1) >= cosine
            near &= ~((home[b] < here) & searches[a, home[b]])  # these two also meet in the other's list, and count there
            links[a[near], b[near]] = links[b[near], a[near]] = True
        np.fill_diagonal(links, False)
        linked = links.any(axis=1)
        if not linked.any():
            return pd.DataFrame({"set_id": [], "linked": [], "n_links": []}, dtype="int64")
        links, ids = links[linked][:, linked], ids[linked]
        return pd.DataFrame({"set_id": ids, "linked": ids[smallest_reachable(links)], "n_links": links @ copies[linked]})

    links = materialize(tasks.groupBy("list", "i", "j").applyInPandas(link, "set_id bigint, linked bigint, n_links bigint"))
    joined = components(links, "set_id", "linked").select(F.col("node").alias("set_id"), F.col("root").alias("component"))
    same = classes.select("set_id", "root", "copies").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = same.groupBy("component").agg(F.min("root").alias("component_id"))
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("others"))
    answers = same.join(lowest, "component").join(counts, "set_id", "left").select(
        "set_id", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("id", "set_id").join(answers, "set_id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))
