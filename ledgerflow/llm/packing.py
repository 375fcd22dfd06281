"""Pack tokenised documents into training sequences with little padding.

Shortest-pack-first over the length histogram.  Documents are cut into pieces
of at most one sequence; only the number of pieces of each length goes to the
driver, a table as long as a sequence.  There lengths are placed longest
first, each time into the kind of pack that is shortest so far, and the counts
of the packing patterns are updated.  Pieces then find their place by rank
among the pieces of their length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from functools import cache, cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.batches import rows_from
from ledgerflow.session import stored

RANKED_TOGETHER = 50_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Byte-level BPE with ``byte_bpe_50k`` of a tokenizer folder.

    The rank file and the tokenizer file hold one vocabulary.  The first is
    several times faster, but lacks the added tokens such as <|endoftext|>, and
    its pattern matcher gives up on white space of hundreds of thousands of
    characters; such texts take the second.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            self.added = [token["content"] for token in json.load(file)["added_tokens"]]

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if not any(token in text for token in self.added):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                pass
        return np.array(self.slow.encode(text, add_special_tokens=False).ids).astype("<u4").tobytes()


@cache
def _encoder(folder: str) -> ByteEncoder:
    return ByteEncoder(folder)


def token_pieces(docs: DataFrame, limit: int = 1024, tokenizers: str | None = None, id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens) of every text, cut into pieces of at most ``limit`` ids.

    A document is its ids followed by id 0; null and empty texts are id 0
    alone.  ``tokenizers`` is the folder of the vocabulary files, by default
    that in TOKENIZER_DIR.  ``with_ids`` adds ``ids``, the piece as little-endian 32-bit
    integers.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ddl = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids

    def cut(texts: pa.Array, names: pa.Array) -> dict:
        out = defaultdict(list)
        owners = []
        encoder = _encoder(folder)
        for i, text in enumerate(texts.to_pylist()):
            ids = encoder.encode(text or "") + bytes(4)
            for start in range(0, len(ids), 4 * limit):
                piece = ids[start : start + 4 * limit]
                owners.append(i)
                out["start"].append(start // 4)
                out["length"].append(len(piece) // 4)
                out["ids_crc32"].append(zlib.crc32(piece))
                out["doc_tokens"].append(len(ids) // 4)
                if with_ids:
                    out["ids"].append(piece)
        return {id_column: names.take(pa.array(owners, pa.int64())), **out}

    return rows_from(docs, ["text", id_column], ddl, cut)


def packing_patterns(histogram: dict[int, int], limit: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, count) patterns that hold ``histogram[length]`` pieces of every length, none over ``limit``."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    used: list[int] = []

    def add(pattern: tuple[int, ...], size: int, count: int) -> None:
        if not packs[size]:
            heappush(used, size)
        packs[size].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not used or used[0] + length > limit:
                add((length,), length, left)
                break
            size = used[0]
            pattern, count = packs[size].pop()
            if not packs[size]:
                heappop(used)
            taken = min(left, count)
            if count > taken:
                add(pattern, size, count - taken)
            add((*pattern, length), size + length, taken)
            left -= taken
    return [x for size in sorted(packs) for x in packs[size]]


def pack(pieces: DataFrame, limit: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: sequences of at most ``limit``, filled from offset 0 without gaps.

    Any table with a ``length`` of 1 to ``limit`` will do; its other columns
    are carried, those named sequence_id and offset replaced.  Equal rows are
    separate pieces.  An empty table gives no sequences.
    """
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    plain = [c for c in names if pieces.schema[c].dataType.typeName() not in ("map", "variant")]
    pieces = stored(pieces.select(*names), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places, sequence, ranks = [], 0, defaultdict(int)
    for lengths, count in packing_patterns(histogram, limit):
        offset = 0
        for length in lengths:
            places.append((length, ranks[length], ranks[length] + count, sequence - ranks[length], offset))
            ranks[length] += count
            offset += length
        sequence += count
    table = pieces.sparkSession.createDataFrame(places, "length long, _from long, _to long, _shift long, offset long")

    groups = max(1, max(histogram.values(), default=0) // RANKED_TOGETHER)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*plain), F.lit(groups)))
    before = (
        dealt.groupBy("length", "_group")
        .count()
        .select("length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    )
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*plain)) - 1
    ranked = dealt.withColumn("_own", own).join(before, ["length", "_group"]).withColumn("_rank", F.col("_own") + F.col("_before"))
    placed = ranked.join(F.broadcast(table), (ranked["length"] == table["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(*[ranked[c] for c in names], (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")
