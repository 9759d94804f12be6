"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

Sets that link with a set of n shingles hold all but a few of its shingles, so among enough of the first ones in a
common order they share some. The order puts shingles of one set only first: a document with many of them links with
nothing and is settled at once. Of the others, each rare shingle is a signature by itself, while frequent ones count in
combinations of two, for which the prefix is extended. Frequent shingles are dealt into groups that grow with
the size class, so the number of combinations grows with the prefix and not with its square.

Sets that share a signature form families. Each pair of a family is verified with its whole sets, block by
block in matrix products, and only a spanning forest of the links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bitmaps import build_bitmap, maybe_in
from clickwise.llm.components import components
from clickwise.llm.shingles import SPACED_WORDS, Powers, shingle_sets
from clickwise.llm.tasks import prepare
from clickwise.session import materialize

WORDS = 5
PERCENT = 80
RARE = 32  # sets that hold a shingle; beyond, it counts in combinations
GROUP_TOKENS = 8  # frequent shingles of one prefix in one group, about
BLOCK_SETS = 1000
BLOCK_TOKENS = 2_000_000
TOKEN_COLUMNS = 2048  # of one matrix product


def may_lack(n: int, percent: int) -> int:
    """How many of its n shingles a set may not share with a set it links with."""
    return n + (-percent * n) // 100


def size_classes(n: int, percent: int) -> set[int]:
    """A set's own class, and that of the largest sets it can link with; two sets that link have one in common."""
    return {n.bit_length(), (n * 100 // percent).bit_length()}


def group_count(size_class: int, percent: int) -> int:
    return max(1, ((100 - percent) << size_class) // 100 // GROUP_TOKENS)


def signatures(n: int, alone: int, shared: list[tuple[int, int]], rest: list[int], percent: int) -> set[int]:
    """Hashes of which two linked sets have one in common.

    ``alone`` counts the set's shingles that no other set holds, ``shared`` has the others of the counted region as
    (number of sets, shingle), and ``rest`` the shingles that follow in the order.
    """
    found: set[int] = set()
    for size_class in size_classes(n, percent):
        wanted, groups = may_lack(n, percent) + 1 - alone, group_count(size_class, percent)
        dealt: dict[int, list[int]] = {}
        for count, token in [*sorted(shared), *((0, t) for t in rest)]:
            if wanted <= 0:
                break
            if count <= RARE:
                found.add(hash((size_class, token)))
                wanted -= 1
            else:
                group = dealt.setdefault(token % groups, [])
                found.update(hash((size_class, other, token)) for other in group)
                wanted -= bool(group)
                group.append(token)
    return found


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The matrix of links between the sets, by exact Jaccard similarity; none links with itself."""
    sizes = np.array([len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(count > 1) - 1
    keep = count[token] > 1
    token, owner = column[token[keep]], owner[keep]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1, TOKEN_COLUMNS):
        a, b = np.searchsorted(token, (start, start + TOKEN_COLUMNS))
        part = np.zeros((len(sets), TOKEN_COLUMNS), np.float32)
        part[owner[a:b], token[a:b] - start] = 1
        both += (part @ part.T).astype(np.int64)  # counts up to the width of a part are exact
    links = both * (100 + percent) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(links, False)
    return links


def smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the smallest index its links lead to."""
    root = np.arange(len(links))
    while True:
        lowest = np.minimum(root, np.where(links, root, len(root)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == root).all():
            return root
        root = lowest


def _scan(docs: DataFrame, words: int, percent: int, word_bytes: np.ndarray, schema: str, rows, wanted=None) -> DataFrame:
    """Run ``rows(doc, shingles)`` on every document, or on those that ``wanted(batch)`` marks; it yields output tuples."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            if wanted:
                batch = batch[wanted(batch)]
            found = [row for doc, tokens in zip(batch["doc"], shingle_sets(batch["text"].tolist(), words, word_bytes, powers))
                     for row in rows(doc, tokens)]
            yield pd.DataFrame(found, columns=columns)

    return docs.mapInPandas(run, schema)


def _set_hash(tokens: np.ndarray) -> int:
    return int((tokens * (tokens >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: the id, ``n_shingles``, ``component_id``, and ``n_links``.

    Two documents link when at least ``percent`` per cent of the shingles of either are in both. ``component_id`` is the
    smallest id that links lead to, and ``n_links`` the number of documents linked directly. A document with fewer words than
    a shingle has its whole sequence as one; one without words, or with null text, links with nothing and is its own
    component. Ids are integers; null ids stay alone, and repeated rows of one id count as copies. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    # Only shingles in this part of the hash range are counted: twice as many as a linked set may lack.
    region = np.uint64(min((1 << 64) - 1, (1 << 64) * 2 * (100 - percent) // 100))

    def counted(doc, tokens):
        if len(tokens):
            yield _set_hash(tokens), tokens[:np.searchsorted(tokens, region)].view(np.int64)

    held = _scan(texts, words, percent, SPACED_WORDS, "set_id bigint, tokens array<bigint>", counted)
    shared = materialize(
        held.select("set_id", F.explode("tokens").alias("token")).groupBy("token")
        .agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.count(F.lit(1)).cast("int").alias("n"))
        .filter(F.col("a") != F.col("b")).select("token", "n"))
    in_others = context.broadcast(build_bitmap(shared, "token"))

    def opened(doc, tokens):
        """A set's first shingles, unless enough of them are its own."""
        n = len(tokens)
        counts = int(np.searchsorted(tokens, region))
        among = tokens[:counts][maybe_in(in_others.value, tokens[:counts])]
        first = rest = None
        if n and counts - len(among) <= may_lack(n, percent):
            reach = may_lack(n, percent) + 1 + max(group_count(c, percent) for c in size_classes(n, percent))
            first, rest = among.view(np.int64), tokens[counts:max(counts, reach)].view(np.int64)
        yield doc, _set_hash(tokens), n, counts, first, rest

    sets = materialize(_scan(texts, words, percent, SPACED_WORDS, "doc bigint, set_id bigint, n bigint, counted int, "
                             "first array<bigint>, rest array<bigint>", opened))
    classes = sets.filter("n > 0").groupBy("set_id").agg(F.min("doc").alias("root"), F.count(F.lit(1)).alias("copies"))

    roots = sets.filter("first IS NOT NULL").join(classes.select("set_id", "root"), "set_id").filter(F.col("doc").eqNullSafe(F.col("root")))
    matched = (roots.select("set_id", F.explode("first").alias("token")).join(shared, "token")
               .groupBy("set_id").agg(F.collect_set(F.struct("n", "token")).alias("shared")))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(s, x) for s, n, counts, rest, pairs in zip(*(batch[c] for c in ("set_id", "n", "counted", "rest", "shared")))
                     for x in signatures(n, counts - len(pairs), [(p["n"], p["token"]) for p in pairs], list(rest), percent)]
            yield pd.DataFrame(found, columns=["set_id", "signature"])

    signed = (roots.select("set_id", "n", "counted", "rest").join(matched, "set_id", "left")
              .withColumn("shared", F.coalesce("shared", F.array().cast("array<struct<n:int,token:bigint>>")))
              .mapInPandas(sign, "set_id bigint, signature bigint"))
    signed = materialize(signed.distinct())
    hubs = (signed.groupBy("signature").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
            .filter(F.col("hub") != F.col("last")))
    families = components(signed.join(hubs, "signature"), "set_id", "hub")
    members = families.select(F.col("node").alias("set_id"), F.col("root").alias("family")).unionByName(
        families.select(F.col("root").alias("set_id"), F.col("root").alias("family"))).distinct()
    links = _verify(texts, members, classes, words, percent)

    joined = components(links, "set_id", "linked")
    joined = joined.select(F.col("node").alias("set_id"), F.col("root").alias("component"))
    same = classes.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = same.groupBy("component").agg(F.min("root").alias("component_id"))
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("others"))
    answers = same.join(lowest, "component").join(counts, "set_id", "left").select(
        "set_id", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("n") > 0
    return (sets.select("doc", "n", F.when(known, F.col("set_id")).alias("set_id")).join(answers, "set_id", "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _verify(texts: DataFrame, members: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each family: ``set_id``, a set it is ``linked`` to (itself if to none), and how many documents it links."""
    context = texts.sparkSession.sparkContext
    members = materialize(members.join(classes, "set_id").select("set_id", "family", "root", "copies"))
    roots = context.broadcast(build_bitmap(members.select(F.xxhash64("root").alias("key")), "key"))
    keyed = texts.select("doc", F.xxhash64("doc").alias("key"), "text")

    def maybe_root(batch: pd.DataFrame) -> np.ndarray:
        return maybe_in(roots.value, batch["key"].to_numpy(np.int64))

    def whole(doc, tokens):
        if len(tokens):
            yield _set_hash(tokens), len(tokens), tokens.view(np.int64)

    # Picked and scanned in one step: two Python steps in a row would keep two Python workers for every running task.
    held = _scan(keyed, words, percent, SPACED_WORDS, "set_id bigint, n bigint, tokens array<bigint>", whole, maybe_root)
    rows = materialize(members.join(held, "set_id"))
    weight = F.greatest(F.col("n") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS))
    blocks = rows.groupBy("family").agg(F.ceil(F.sum(weight)).cast("int").alias("blocks"))
    bins = max(1, int(rows.agg(F.sum(weight)).first()[0] or 0))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    # Families of one block share bins. Larger ones get a task for every two blocks.
    paired = (rows.join(blocks, "family").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
              .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")))
              .select("bin", "blocks", "i", "j", "family", "own", "set_id", "copies", "tokens"))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in batch.groupby("family"):
            part = part.drop_duplicates("set_id")
            ids, side, copies = (part[c].to_numpy() for c in ("set_id", "own", "copies"))
            if len(ids) < 2:
                continue
            links = linked_sets([t.view(np.uint64) for t in part["tokens"]], percent)
            if part["i"].iat[0] != part["j"].iat[0]:
                links &= side[:, None] != side
            linked = links.any(axis=1)
            found.append(pd.DataFrame({"set_id": ids, "linked": ids[smallest_reachable(links)], "n_links": links @ copies})[linked])
        return pd.concat(found) if found else pd.DataFrame({"set_id": [], "linked": [], "n_links": []}, dtype="int64")

    return materialize(paired.groupBy("bin", F.col("blocks") == 1, "i", "j").applyInPandas(
        link, "set_id bigint, linked bigint, n_links bigint"))
