"""Removal of every passage of 50 bytes or more that also stands in an earlier document.

A suffix array of the whole corpus would have to be merged from all machines. Instead, the text is cut where its content
says so: each window of 50 bytes chooses the smallest hash of the 24-byte strings in it, its anchor. Equal windows choose
equal anchors, so consecutive windows with one anchor form a run, and only runs around the same anchor can share a window.

Anchors seen only once are dropped at once. A run whose whole text stands in an earlier document is removed without looking
closer. What is left are the edges of repeated passages: there the distinct runs around an anchor meet in one shard. Those that
agree with no other one for long enough around the anchor are left out. The suffix array of the others is built by induced
sorting and tells which of their windows an earlier document has.
A frequent phrase may have more surroundings than a task can hold; the windows around such an anchor are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.bitmaps import build_bitmap, fitting_bits, maybe_in
from clickwise.llm.shingles import BYTE_HASHES, Powers, mix
from clickwise.llm.suffix_array import equal_prefixes, suffix_array
from clickwise.llm.tasks import prepare
from clickwise.session import new_run_dir, remove_run_dir, stored

LENGTH = 50
ANCHOR = 24  # longer: fewer chance meetings of unrelated text; shorter: fewer anchors
SHARD_BYTES = 1_000_000
CROWD_BYTES = 4_000_000  # distinct runs around one anchor that still go to one shard
PIECE = 1 << 17  # bytes looked at together; what is worked out for them fits a core's cache
PLACE_BITS = 22
PARTS = 1024  # of the anchors' range of hashes, which are counted one by one
PACKED = 1 << 20  # anchors that a task packs at once


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int, int]], np.ndarray]]:
    """Text in pieces of bounded size: for each part its document, where it starts there, and where in the piece.

    A text beyond the bound is cut so that every window lies in one part.
    """
    parts, data, size = [], [], 0
    for k, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[start:start + PIECE + length - 1]
            if size and size + len(part) > PIECE:
                yield parts, np.frombuffer(b"".join(data), np.uint8)
                parts, data, size = [], [], 0
            parts.append((k, start, size))
            data.append(part)
            size += len(part)
    if size:
        yield parts, np.frombuffer(b"".join(data), np.uint8)


def runs(texts: list[bytes], length: int, powers: Powers) -> Iterator[pd.DataFrame]:
    """Runs of windows with one anchor: ``row`` (the text), ``anchor``, ``at`` (where in the run the anchor is), ``run`` (hash of
    the run's bytes), ``start`` and ``stop`` (of the windows' starts)."""
    for parts, data in _pieces(texts, length):
        if len(data) < length:
            continue
        up, down = powers.upto(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_HASHES[data] * down[:len(data)], dtype=np.uint64)])
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * up[:len(data) - ANCHOR + 1])
        # The place breaks ties towards the left, and tells where the smallest hash is.
        least = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        span, wide = length - ANCHOR + 1, 1
        while wide * 2 <= span:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if span > wide:
            least = np.minimum(least[:wide - span], least[span - wide:])
        row, offset, at = (np.array(x) for x in zip(*parts))
        ends = np.append(at[1:], len(data))
        inside = np.zeros(len(least) + 1, np.int8)  # windows that lie in one part
        whole = ends - at >= length
        np.add.at(inside, at[whole], 1)
        np.add.at(inside, ends[whole] - length + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        first = np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]])
        first[at[at < len(first)]] = True
        start = np.flatnonzero(first & inside)
        breaks = np.flatnonzero(first | ~inside)
        stop = np.append(breaks, len(least))[np.searchsorted(breaks, start, side="right")]
        part = np.searchsorted(at, start, side="right") - 1
        place = (least[start] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        end = stop + length - 1
        text = mix((sums[end] - sums[start]) * up[start] + (end - start).astype(np.uint64))
        shift = offset[part] - at[part]
        yield pd.DataFrame({"row": row[part], "anchor": grams[place].view(np.int64), "at": place - start, "run": text.view(np.int64),
                            "start": start + shift, "stop": stop + shift})


def packed_anchors(anchors: np.ndarray) -> pd.DataFrame:
    """Anchors (unsigned) by ``part`` of their range, each at most twice: that is enough to tell that it occurs again.

    Their bytes are swapped, since chosen as the smallest they crowd at the lower end.
    """
    anchors = np.sort(anchors.byteswap())
    anchors = anchors[np.concatenate([np.ones(min(2, len(anchors)), bool), anchors[2:] != anchors[:-2]])]
    part = (anchors // np.uint64((1 << 64) // PARTS)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return pd.DataFrame({"part": part[first], "anchors": [x.tobytes() for x in np.split(anchors, first[1:])]})


def repeated_anchors(packed: pd.DataFrame) -> pd.DataFrame:
    """The anchors that occur more than once in one part of the range."""
    anchors = np.sort(np.frombuffer(b"".join(packed["anchors"]), np.uint64))
    again = anchors[1:][anchors[1:] == anchors[:-1]]
    return pd.DataFrame({"anchor": again[np.diff(again, prepend=~again[:1]) != 0].byteswap().view(np.int64)})


def _encoded(batch: pd.DataFrame) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]


def may_share(batch: pd.DataFrame, length: int, steps: int = 4) -> np.ndarray:
    """Per distinct run (``at``, ``text``), whether another one may have a window of it.

    Equal windows hold their anchor at the same place, so both runs agree in ``length`` bytes around it. For some step they also
    agree in the fewest bytes to the left and to the right that any window of that step holds, and these are compared as hashes.
    """
    sizes = batch["text"].str.len().to_numpy()
    data = np.frombuffer(b"".join(batch["text"]), np.uint8)
    up, down = Powers().upto(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_HASHES[data] * down[:len(data)], dtype=np.uint64)])
    start = np.cumsum(sizes) - sizes
    at, found = start + batch["at"].to_numpy(), np.zeros(len(batch), bool)
    cuts = np.linspace(0, length - ANCHOR + 1, steps + 1).astype(int)  # of how many bytes of a window precede its anchor
    for least, most in zip(cuts[:-1], cuts[1:] - 1):
        a, b = at - least, at + length - most
        here = np.flatnonzero((a >= start) & (b <= start + sizes))
        _, key, times = np.unique((sums[b[here]] - sums[a[here]]) * up[a[here]], return_inverse=True, return_counts=True)
        found[here[times[key] > 1]] = True
    return found


def earlier_windows(batch: pd.DataFrame, length: int) -> pd.DataFrame:
    """For distinct runs (``anchor``, ``at``, ``run``, ``doc``, ``text``) the windows that a run of a smaller ``doc`` has: ``a`` to ``b``."""
    batch = batch[may_share(batch, length)]
    sizes = batch["text"].str.len().to_numpy()
    data = np.frombuffer(b"".join(batch["text"]), np.uint8)
    owner = np.repeat(np.arange(len(batch)), sizes)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(data):
        return pd.DataFrame({"anchor": [], "run": [], "a": [], "b": []}, dtype="int64")
    order = suffix_array(data, length)
    equal = equal_prefixes(data, order, length)
    # Windows that reach into the next run are none. They may part equal windows in the order, so they go first.
    valid = at + length <= sizes[owner]
    chain = np.cumsum(~equal[order])
    order, chain = order[valid[order]], chain[valid[order]]
    doc = batch["doc"].to_numpy()[owner[order]]
    first = np.flatnonzero(np.concatenate([[True], np.diff(chain) != 0]))
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    gone = np.sort(order[least < doc])
    if not len(gone):
        return pd.DataFrame({"anchor": [], "run": [], "a": [], "b": []}, dtype="int64")
    new = np.concatenate([[True], (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)])
    last = np.append(np.flatnonzero(new)[1:], len(gone)) - 1
    run = owner[gone[new]]
    return pd.DataFrame({"anchor": batch["anchor"].to_numpy()[run], "run": batch["run"].to_numpy()[run],
                         "a": at[gone[new]], "b": at[gone[last]] + 1})


def earlier_single_windows(found: DataFrame, length: int) -> DataFrame:
    """What ``earlier_windows`` tells, with each window a row of its own: however many runs hold it, they meet in no one task."""
    starts = found.select("anchor", "run", "doc", "text", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("a"))
    windows = starts.select("anchor", "run", "doc", "a", F.substring("text", F.col("a") + 1, F.lit(length)).alias("window"))
    first = windows.groupBy("window").agg(F.min("doc").alias("first"))
    return windows.join(first, "window").filter("doc > first").select("anchor", "run", "a", (F.col("a") + 1).alias("b"))


def repeated_windows(docs: DataFrame, length: int, folder: str, crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """``doc``, and ``a`` to ``b`` (exclusive): starts of windows that also start in a smaller ``doc``. Needs doc and text.

    The result reads tables kept in ``folder``.
    Which anchors are shared is told by their whole hash. Later tables carry its lower half; anchors that share it are only looked at together.
    """
    context = docs.sparkSession.sparkContext

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, waiting, size = Powers(), [], 0
        for batch in batches:
            for found in runs(_encoded(batch), length, powers):
                waiting.append(found["anchor"].to_numpy().view(np.uint64))
                size += len(found)
                if size >= PACKED:
                    yield packed_anchors(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield packed_anchors(np.concatenate(waiting))

    shared = stored(docs.mapInPandas(anchors, "part int, anchors binary").groupBy("part")
                    .applyInPandas(repeated_anchors, "anchor bigint"), "shared", folder)
    wanted = context.broadcast(build_bitmap(shared, "anchor", fitting_bits(shared.count())))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            kept = [found[maybe_in(wanted.value, found["anchor"].to_numpy())] for found in runs(_encoded(batch), length, powers)]
            if kept:
                found = pd.concat(kept)
                yield found.assign(doc=batch["doc"].to_numpy()[found["row"]], anchor=found["anchor"].astype("int32"))[
                    ["doc", "anchor", "run", "start", "stop"]]

    held = stored(docs.mapInPandas(places, "doc bigint, anchor int, run bigint, start int, stop int"), "held", folder)
    distinct = stored(held.groupBy("anchor", "run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"),
                                                        F.max(F.col("stop") - F.col("start")).alias("windows")), "distinct", folder)
    edges = stored(distinct.groupBy("anchor").agg(F.min("run").alias("a"), F.max("run").alias("b"),
                                                  F.sum(F.col("windows") + length - 1).alias("bytes")).filter("a != b"), "edges", folder)
    crowds = edges.filter(F.col("bytes") > crowd_bytes)
    at_edges, at_crowds = (context.broadcast(build_bitmap(anchors, "anchor", fitting_bits(anchors.count()))) for anchors in (edges, crowds))
    shards = 1 + int(edges.filter(F.col("bytes") <= crowd_bytes).agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES

    def texts_around(crowded: bool) -> DataFrame:
        def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            powers = Powers()
            for batch in batches:
                texts, kept = _encoded(batch), []
                for found in runs(texts, length, powers):
                    found = found[maybe_in(at_edges.value, found["anchor"].to_numpy())]
                    kept.append(found[maybe_in(at_crowds.value, found["anchor"].to_numpy()) == crowded])
                if kept:
                    found = pd.concat(kept)
                    found = found.assign(doc=batch["doc"].to_numpy()[found["row"]]).sort_values("doc").drop_duplicates("run")
                    yield pd.DataFrame({"doc": found["doc"], "anchor": found["anchor"].astype("int32"), "at": found["at"], "run": found["run"], "text": [
                        texts[r][a:b + length - 1] for r, a, b in zip(found["row"], found["start"], found["stop"])]})

        return (docs.mapInPandas(contents, "doc bigint, anchor int, at int, run bigint, text binary")
                .groupBy("anchor", "at", "run", "text").agg(F.min("doc").alias("doc")))

    windows = (texts_around(crowded=False).groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
               .applyInPandas(lambda batch: earlier_windows(batch, length), "anchor int, run bigint, a int, b int"))
    if not crowds.isEmpty():
        crowded = stored(texts_around(crowded=True), "crowded", folder)
        windows = windows.unionByName(earlier_single_windows(crowded, length))
    windows = stored(windows, "windows", folder)  # so that the shuffled texts are gone before the runs are joined
    partly = windows.groupBy("anchor", "run").agg(F.collect_list(F.struct("a", "b")).alias("parts"))  # a run has few windows

    # All of a run goes where an earlier document has it, and parts of it in the first document that has it.
    # Stored, so that Spark can split the join below where one run stands in very many documents.
    found = stored(distinct.join(partly, ["anchor", "run"], "left").filter("first != last OR parts IS NOT NULL")
                   .select("anchor", "run", "first", "parts"), "found", folder)
    whole = F.array(F.struct(F.col("start").alias("a"), F.col("stop").alias("b")))
    parts = F.transform("parts", lambda p: F.struct((F.col("start") + p["a"]).alias("a"), (F.col("start") + p["b"]).alias("b")))
    return (held.join(found, ["anchor", "run"])
            .select("doc", F.inline(F.when(F.col("doc") > F.col("first"), whole).otherwise(parts))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a smaller id; all strings are
    judged on the text as it came. Null texts count as empty. Ids are integers that name one document each: a row with a null
    id loses nothing, and rows that repeat an id are treated as one document, of which all copies lose the same. ``crowd_bytes``
    bounds what one task holds of the text around a frequent phrase, and changes no result.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    folder = new_run_dir(spark, "passages")
    windows = repeated_windows(texts.filter("doc IS NOT NULL AND text IS NOT NULL"), length, folder, crowd_bytes)
    spans = stored(windows.groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("spans")), "spans")
    remove_run_dir(spark, folder)
    touched = spark.sparkContext.broadcast(build_bitmap(spans.select(F.xxhash64("doc").alias("key")), "key"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, spans in batches:
            rows = []
            for t, found in zip(text, spans):
                data = (t or "").encode("utf-8", "surrogatepass")
                if found is None or not len(found):
                    rows.append((len(data), 0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, [min(s["a"], len(data)) for s in found], 1)
                np.add.at(change, [min(s["b"] + length - 1, len(data)) for s in found], -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))),
                             np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    result = F.pandas_udf(cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    # Only texts that may lose something meet their spans; the others are answered where they are read.
    maybe = F.pandas_udf(lambda keys: pd.Series(maybe_in(touched.value, keys.to_numpy(np.int64))), "boolean")
    marked = texts.withColumn("touched", maybe(F.xxhash64("doc")))
    whole = marked.filter("NOT touched").select("doc", F.coalesce("text", F.lit("")).cast("binary").alias("kept")).select(
        "doc", F.struct(F.octet_length("kept").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
                        F.lit(0).cast("bigint").alias("n_spans"), "kept").alias("r"))
    cut_texts = marked.filter("touched").select("doc", "text").join(spans, "doc", "left").select("doc", result("text", "spans").alias("r"))
    return (whole.unionByName(cut_texts)
            .select(F.col("doc").alias(id_col), "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept"))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the bytes left in their place."""
    return remove_repeats(docs, id_col, text_col).select(
        id_col, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
