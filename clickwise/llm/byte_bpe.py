"""Byte-level BPE encoding and decoding by recursive DuckDB queries in each partition.

A text is split into words by the vocabulary's pattern. Each task encodes every distinct word once: its bytes become
rows of (word, position, token), the rows join the merge table, and a recursive query contracts the leftmost pair of
the lowest rank in every word until no pair merges. Decoding joins the tokens' bytes in order of position.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.tasks import in_parts, prepare

# Letters or digits with one space before them, contractions, other signs, then white space.
SPLIT_PATTERN = (r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PART_CHARS = 1 << 20  # of texts split and encoded together
QUERY_ROWS = 1 << 21  # that a recursive query may make; it keeps those of all its turns in memory
CACHE_BYTES = 160 << 20  # of words that a task remembers; with more, it starts afresh
WORD_BYTES = 250  # that a remembered word takes besides its letters and ids
LONG_WORD = 512  # characters; contracted many pairs at a time
HUGE_WORD = 20_000  # characters; contracted with a heap, since a query would keep several copies in memory

# The tokens a word ends with, in order, with their bytes.
RESULT = """
SELECT s.word, s.turn, s.pos, s.token, v.bytes FROM step s JOIN (SELECT word, max(turn) AS turn FROM step GROUP BY word) USING (word, turn)
JOIN vocabulary v ON v.id = s.token ORDER BY s.word, s.pos
"""

# Each token carries the next one. The leftmost pair of the lowest rank merges into its right place.
CONTRACT = """
WITH RECURSIVE step(word, turn, pos, token, next_pos, next) AS (
  SELECT word, 0, pos, token, next_pos, next FROM bytes
  UNION ALL
  (WITH least AS (
     SELECT word, min((merged::BIGINT << 32) | (pos << 16) | next_pos) AS pair
     FROM step JOIN merges ON a = token AND b = next GROUP BY word),
   best AS (
     SELECT word, (pair >> 32)::INT AS merged, ((pair >> 16) & 65535)::INT AS l, (pair & 65535)::INT AS r FROM least)
   SELECT word, turn + 1, pos, CASE WHEN pos = r THEN merged ELSE token END,
          CASE WHEN next_pos = l THEN r ELSE next_pos END, CASE WHEN next_pos = l THEN merged ELSE next END
   FROM step JOIN best USING (word) WHERE pos <> l))
""" + RESULT

# The same for very long words, in fewer turns. ``settled``: no merge with this token has a lower rank, so all its pairs
# in a word can merge at once. Of pairs that overlap ("aaa"), every other one counts from the left. After ``$turns`` turns
# the query ends, and the next one starts from its result.
CONTRACT_LONG = """
WITH RECURSIVE step(word, turn, pos, token) AS (
  SELECT word, 0, pos, token FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT s.*, m.merged, m.settled
     FROM (SELECT *, lead(token) OVER w AS next, row_number() OVER w AS n
           FROM step WHERE turn < $turns WINDOW w AS (PARTITION BY word ORDER BY pos)) s
     LEFT JOIN merges m ON m.a = s.token AND m.b = s.next),
   least AS (
     SELECT word, min(merged) AS merged, arg_min(n, (merged, n)) AS first FROM pairs WHERE merged IS NOT NULL GROUP BY word),
   hits AS (
     SELECT p.*, (p.merged = l.merged AND (p.settled OR p.n = l.first)) IS TRUE AS hit FROM pairs p JOIN least l USING (word)),
   runs AS (
     SELECT *, n - coalesce(max(CASE WHEN NOT hit THEN n END) OVER (PARTITION BY word ORDER BY n), 0) AS run FROM hits),
   marked AS (
     SELECT *, hit AND run % 2 = 1 AS joins FROM runs)
   SELECT word, turn + 1, pos, CASE WHEN joins THEN merged ELSE token END
   FROM (SELECT *, lag(joins) OVER (PARTITION BY word ORDER BY n) AS taken FROM marked) WHERE taken IS NOT TRUE))
""" + RESULT

# The bytes of each list of ids, in order of position.
DECODE = """
SELECT doc, unhex(string_agg(hex(v.bytes), '' ORDER BY i.pos)) AS bytes FROM ids i JOIN vocabulary v ON v.id = i.token GROUP BY doc
"""


class Vocabulary(NamedTuple):
    """Token bytes by id, and every way to join two tokens to a third; a few MB whatever the corpus."""

    tokens: pa.Table  # id, bytes
    merges: pa.Table  # a, b, merged, settled
    of_byte: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of base64 tokens and ranks. Runs on the driver; tasks get the vocabulary with the query."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
              if t[:k] in ranks and t[k:] in ranks]
    unsettled = {part for a, b, merged in merges for part in (a, b) if merged < part}
    a, b, merged = zip(*merges) if merges else ((), (), ())
    return Vocabulary(
        pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys(), pa.binary())}),
        pa.table({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "merged": pa.array(merged, pa.int32()),
                  "settled": pa.array([m not in unsettled for m in merged], pa.bool_())}),
        np.array([ranks[bytes([x])] for x in range(256)], np.int32))


class WordCoder:
    """Encodes and decodes distinct words in an in-memory DuckDB, and remembers them."""

    def __init__(self, tokens: pa.Table, merges: pa.Table, of_byte: np.ndarray) -> None:
        import duckdb

        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        self.of_byte = of_byte
        for name, table in (("vocabulary", tokens), ("merges", merges)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.known_bytes = 0
        self.merge_table = merges

    @cached_property
    def merges(self) -> dict[int, int]:
        """What each pair of tokens merges into; only words too long for a query need it here."""
        pairs = self.merge_table["a"].to_numpy().astype(np.int64) << 32 | self.merge_table["b"].to_numpy()
        return dict(zip(pairs.tolist(), self.merge_table["merged"].to_pylist()))

    def close(self) -> None:
        self.db.close()
        self.known.clear()

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet; long ones one by one."""
        if self.known_bytes > CACHE_BYTES:
            self.known.clear()
            self.known_bytes = 0
        part, size = [], 0
        for word in words - self.known.keys():
            if len(word) > LONG_WORD:
                self._encode([word], self._contract_long if len(word) <= HUGE_WORD else self._contract_heap)
                continue
            length = len(word.encode("utf-8", "surrogatepass"))
            rows = length * (length + 1) // 2  # each turn leaves one token less
            if part and size + rows > QUERY_ROWS:
                self._encode(part, self._contract)
                part, size = [], 0
            part.append(word)
            size += rows
        if part:
            self._encode(part, self._contract)

    def _contract(self, tokens: pa.Table) -> pa.Table:
        self.db.register("bytes", tokens)
        rows = self.db.sql(CONTRACT).to_arrow_table()
        self.db.unregister("bytes")
        return rows

    def _contract_long(self, tokens: pa.Table) -> pa.Table:
        while True:
            turns = max(1, QUERY_ROWS // len(tokens))
            self.db.register("bytes", tokens)
            tokens = self.db.sql(CONTRACT_LONG, params={"turns": turns}).to_arrow_table()
            self.db.unregister("bytes")
            if tokens["turn"][0].as_py() < turns:
                return tokens

    def _contract_heap(self, table: pa.Table) -> pa.Table:
        """One word of any length: a heap gives the next pair to merge, and neighbours are linked by position."""
        token = table["token"].to_pylist()
        n, merges = len(token), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def pair(i: int, j: int) -> int | None:
            merged = merges.get(token[i] << 32 | token[j])
            return None if merged is None else merged << 32 | i

        heap = [x for x in map(pair, range(n - 1), range(1, n)) if x is not None]
        heapify(heap)
        while heap:
            next_pair = heappop(heap)
            i = next_pair & 0xFFFFFFFF
            j = after[i]
            if token[i] < 0 or j == n or pair(i, j) != next_pair:
                continue  # one of the two has merged since
            token[i], token[j], after[i] = next_pair >> 32, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (new := pair(i, after[i])) is not None:
                    heappush(heap, new)
            if i and (new := pair(before[i], i)) is not None:
                heappush(heap, new)
        ids = np.array([t for t in token if t >= 0], np.int32)
        self.db.register("ids", pa.table({"pos": np.arange(len(ids)), "token": ids}))
        rows = self.db.sql("SELECT 0 AS word, token, bytes FROM ids JOIN vocabulary ON id = token ORDER BY pos").to_arrow_table()
        self.db.unregister("ids")
        return rows

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of little-endian 32-bit ids stands for."""
        sizes = np.array([len(x) // 4 for x in ids])
        doc = np.repeat(np.arange(len(ids)), sizes)
        self.db.register("ids", pa.table({"doc": doc, "pos": np.arange(len(doc)), "token": np.frombuffer(b"".join(ids), "<u4")}))
        found = dict(self.db.sql(DECODE).fetchall())
        self.db.unregister("ids")
        return [found.get(k, b"") for k in range(len(ids))]

    def _encode(self, words: list[str], contract: Callable[[pa.Table], pa.Table]) -> None:
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(x) for x in raw])
        tokens = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw), dtype=np.int32), lengths)
        pos = (np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
        last = np.append(word[1:] != word[:-1], True)
        rows = contract(pa.table({
            "word": word, "pos": pos, "token": tokens, "next_pos": pa.array(pos + np.int32(1), mask=last),
            "next": pa.array(np.append(tokens[1:], np.int32(0)), mask=last)})).combine_chunks()
        ids, decoded = rows["token"].to_numpy().astype("<u4").tobytes(), b"".join(rows["bytes"].to_pylist())
        ends = np.cumsum(np.bincount(rows["word"].to_numpy(), minlength=len(raw))) * 4
        start = at = 0
        for word, end, length in zip(words, ends.tolist(), lengths.tolist()):
            self.known[word] = ids[start:end], decoded[at:at + length]
            self.known_bytes += WORD_BYTES + 2 * length + end - start
            start, at = end, at + length


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids",
           decoded_col: str = "decoded") -> DataFrame:
    """All columns plus the token ids (little-endian unsigned 32-bit integers, as binary) and the bytes they decode to.

    Special tokens in a text are ordinary text. Null and empty texts have no ids. Every row is encoded on its own,
    so repeated rows don't matter. Columns with the names of the new ones are replaced.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import regex

        split = regex.compile(SPLIT_PATTERN)
        with closing(WordCoder(*shared.value)) as coder:
            for part in (part for batch in batches for part in in_parts(batch.fillna("").tolist(), PART_CHARS)):
                texts = [split.findall(t) for t in part]
                coder.learn(set().union(*texts))
                yield pd.DataFrame([map(b"".join, zip(*map(coder.known.__getitem__, words))) if words else (b"", b"") for words in texts],
                                   columns=["ids", "decoded"])

    code = F.pandas_udf(run, "ids binary, decoded binary")
    return (docs.withColumn("_code", code(F.col(text_col)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, decoded_col)], F.col("_code.ids").alias(ids_col),
                    F.col("_code.decoded").alias(decoded_col)))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """All columns plus the text that stored token ids stand for; a column of its name is replaced.

    Null and empty ids give an empty text. Ids that break a character in two show U+FFFD in its place.
    """
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with closing(WordCoder(*shared.value)) as coder:
            for part in (part for batch in batches for part in in_parts([x or b"" for x in batch], PART_CHARS)):
                yield pd.Series([x.decode("utf-8", "replace") for x in coder.decode(part)], dtype=object)

    columns = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(*columns, F.pandas_udf(run, "string")(F.col(ids_col)).alias(text_col))


def token_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the number of tokens, and the SHA-256 of the ids and of the decoded bytes."""
    coded = encode(docs.select(id_col, text_col), vocabulary, text_col, "ids", "decoded")
    return coded.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
