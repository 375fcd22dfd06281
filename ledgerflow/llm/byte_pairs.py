"""Byte-level BPE ids of texts, and texts from ids, by recursive SQL inside the tasks.

Each task keeps a small in-memory DuckDB with the vocabulary and its merge
table: every pair of tokens whose bytes together are a token, ranked by that
token.  A word is a row with one character for each of its tokens, at first
its bytes; the query joins neighbouring characters with the merge table and
contracts the word's leftmost pair of the smallest rank, until no pair of any
word is in the table.  A very long word is a row per token instead, so that
no merge copies all of it.  Decoding joins ids with the vocabulary and
concatenates their bytes in order.
"""

from __future__ import annotations

import base64
import functools
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from ledgerflow.llm.batches import with_columns

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNASSIGNED = 0x378
PART_CHARS = 1 << 19
WORDS_KEPT = 1_000_000
BYTES_AT_ONCE = 1 << 18
# The character of a token is its id plus this: no surrogate, whatever the id.
SIGN = 1 << 16
# The query keeps a place in a word's row in eight bits.
ROW_BYTES = 255
IDS_AT_ONCE = 1 << 19
# A single white space between other characters starts a new word, so a long text may be cut there.
CUT = regex.compile(r"(?<=\S)\s(?=\S)")

MERGES = """
    CREATE TABLE merges AS
    SELECT a.id AS first, b.id AS second, whole.id AS made
    FROM vocabulary whole, range(2, length(whole.piece), 2) cut(n)
    JOIN vocabulary a ON a.piece = whole.piece[:n] JOIN vocabulary b ON b.piece = whole.piece[n + 1:]
"""
# Merging such a token can open a pair of a smaller rank, so that only its leftmost place may be contracted at once.
URGENT = """
    CREATE TABLE urgent AS
    SELECT DISTINCT part AS made FROM (SELECT unnest([first, second]) AS part, made FROM merges) WHERE made < part
"""
PAIRS = f"CREATE TABLE pairs AS SELECT chr(first + {SIGN}) || chr(second + {SIGN}) AS pair, made FROM merges"
ENCODE = f"""
    WITH RECURSIVE words(word, signs) AS (
        SELECT word, piece FROM pieces
        UNION ALL
        SELECT word, substring(signs, 1, (best & 255) - 1) || chr((best >> 8)::INTEGER + {SIGN}) || substring(signs, (best & 255) + 2)
        FROM (
            SELECT word, any_value(signs) AS signs, min(made::BIGINT * 256 + place) AS best
            FROM (SELECT word, signs, unnest(range(1, length(signs))) AS place FROM words) JOIN pairs ON pair = substring(signs, place, 2)
            GROUP BY word
        )
    )
    SELECT arg_min(signs, length(signs)) AS signs FROM words GROUP BY word ORDER BY word
"""
ENCODE_LONG = f"""
    WITH RECURSIVE tokens(word, place, id) USING KEY (word, place) AS (
        SELECT word, n, byte.id
        FROM (SELECT word, piece, unnest(range(length(piece) // 2)) AS n FROM pieces) bytes
        JOIN vocabulary byte ON byte.piece = bytes.piece[2 * n + 1 : 2 * n + 2]
        UNION
        SELECT word, unnest([place, next_place]), unnest([made, -1])
        FROM (
            SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY place) AS nth, row_number() OVER (PARTITION BY word ORDER BY place) AS nth_in_word
            FROM (
                SELECT *, seat - row_number() OVER (PARTITION BY word ORDER BY place) AS run
                FROM (
                    SELECT near.*, merges.made, min(merges.made) OVER (PARTITION BY word) AS smallest
                    FROM (
                        SELECT word, place, id, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place, row_number() OVER w AS seat
                        FROM recurring.tokens WHERE id >= 0 AND word IN (SELECT word FROM tokens)
                        WINDOW w AS (PARTITION BY word ORDER BY place)
                    ) near JOIN merges ON first = id AND second = next_id
                ) WHERE made = smallest
            )
        ) WHERE nth_in_word = 1 OR nth % 2 = 1 AND made NOT IN (SELECT made FROM urgent)
    )
    SELECT string_agg(chr(id + {SIGN}), '' ORDER BY place) AS signs FROM tokens WHERE id >= 0 GROUP BY word ORDER BY word
"""
DECODE = """
    SELECT text, unhex(string_agg(piece, '' ORDER BY place)) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@functools.cache
def newer_characters() -> dict[int, int]:
    """Letters and digits of this ``regex`` that the tokenizer's older Unicode tables don't know, mapped to an unassigned character."""
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([i]): i for i in range(256)}
    known = bytes(tiktoken.Encoding("characters", pat_str=r"\p{L}|\p{N}", mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text))
    return dict.fromkeys(map(ord, set(regex.findall(r"\p{L}|\p{N}", text)) - set(known.decode())), UNASSIGNED)


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    plain = text if text.isascii() else text.translate(newer_characters())
    if plain == text:
        return regex.findall(PATTERN, text)
    return [text[m.start() : m.end()] for m in regex.finditer(PATTERN, plain)]


class Vocabulary:
    """One task's database of tokens and merges, and the ids of the words it met last."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        pieces = [base64.b64decode(piece) for piece, _ in pairs]
        ids = np.array([int(rank) for _, rank in pairs], np.int32)
        self.own = {piece.decode(): i.tobytes() for piece, i in zip(pieces, ids) if _is_text(piece)}
        self.known = dict(self.own)
        self.inside = np.zeros(65536, bool)
        for piece in pieces:
            self.inside[_neighbours(piece)] = True
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        self._table("vocabulary", {"piece": pa.array([p.hex().upper() for p in pieces]), "id": pa.array(ids)})
        self.database.execute(MERGES)
        self.database.execute(URGENT)
        self.database.execute(PAIRS)
        self.signs = {piece[0]: chr(i + SIGN) for piece, i in zip(pieces, ids.tolist()) if len(piece) == 1}

    def _table(self, name: str, columns: dict) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _contract(self, data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The tokens of each part of ``data``, one character for each."""
        made = np.empty(len(starts), object)
        long = stops - starts > ROW_BYTES
        for rows, query, text, width in (
            (np.flatnonzero(~long), ENCODE, data.decode("latin-1").translate(self.signs), 1),
            (np.flatnonzero(long), ENCODE_LONG, data.hex().upper(), 2),
        ):
            if len(rows):
                pieces = [text[width * a : width * b] for a, b in zip(starts[rows].tolist(), stops[rows].tolist())]
                self._table("pieces", {"word": np.arange(len(rows), dtype=np.int32), "piece": pieces})
                made[rows] = self.database.execute(query).fetchnumpy()["signs"]
        return made

    def learn(self, words: list[str]) -> None:
        """Find the ids of words that aren't tokens themselves.

        Two bytes that are neighbours in no token are never merged, so a word
        is cut between them and its parts are contracted side by side.
        """
        encoded = [word.encode() for word in words]
        ends = np.cumsum([len(data) for data in encoded])
        first = 0
        while first < len(words):
            begin = ends[first] - len(encoded[first])
            last = max(int(np.searchsorted(ends, begin + BYTES_AT_ONCE, "right")), first + 1)
            data, stops = b"".join(encoded[first:last]), ends[first:last] - begin
            cuts = np.union1d(np.flatnonzero(~self.inside[_neighbours(data)]) + 1, stops)
            parts = self._contract(data, np.array([0, *cuts[:-1]]), cuts)
            ids = np.frombuffer("".join(parts).encode("utf-32-le"), np.int32) - np.int32(SIGN)
            bounds = np.cumsum([0, *map(len, parts)])[[0, *(np.searchsorted(cuts, stops) + 1)]].tolist()
            for word, a, b in zip(words[first:last], bounds, bounds[1:]):
                self.known[word] = ids[a:b].tobytes()
            first = last

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as 32-bit numbers; null counts as empty."""
        made: list[list[bytes]] = [[] for _ in texts]
        pending: list[tuple[int, list[str]]] = []

        def finish() -> None:
            if len(self.known) > WORDS_KEPT:
                self.known = dict(self.own)
            self.learn(list(set().union(*(words for _, words in pending)).difference(self.known)))
            for row, words in pending:
                made[row].append(b"".join(map(self.known.__getitem__, words)))
            pending.clear()

        waiting = 0
        for row, value in enumerate(texts):
            text, at = value.as_py() or "", 0
            while at < len(text):
                cut = CUT.search(text, at + PART_CHARS) if len(text) - at > PART_CHARS else None
                end = cut.start() if cut else len(text)
                pending.append((row, split_words(text[at:end])))
                waiting, at = waiting + end - at, end
                if waiting >= PART_CHARS:
                    finish()
                    waiting = 0
        finish()
        return [b"".join(parts) for parts in made]

    def decode(self, column: pa.Array) -> list[bytes]:
        """The bytes of each list of ids; ids outside the vocabulary have none."""
        made: list[list[bytes]] = [[] for _ in column]
        ids = column.flatten()
        owner = np.repeat(np.arange(len(column), dtype=np.int32), column.value_lengths().fill_null(0).to_numpy())
        for at in range(0, len(ids), IDS_AT_ONCE):
            part = ids.slice(at, IDS_AT_ONCE)
            self._table("tokens", {"text": pa.array(owner[at : at + len(part)]), "place": np.arange(len(part), dtype=np.int32), "id": part})
            for row, data in self.database.execute(DECODE).fetchall():
                made[row].append(data)
        return [b"".join(parts) for parts in made]


def _is_text(piece: bytes) -> bool:
    try:
        return bool(piece.decode())
    except UnicodeDecodeError:
        return False


def _neighbours(data: bytes) -> np.ndarray:
    """Each two neighbouring bytes as one number."""
    values = np.frombuffer(data, np.uint8).astype(np.int32)
    return values[:-1] * 256 + values[1:]


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """One a Python worker, for all its tasks."""
    return Vocabulary(path)


def encode_bytes(docs: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ids, the tokens of each whole text under the rank file at ``path``.

    A null text has no ids, like an empty one.  Repeated rows are encoded
    alike, and a column named ids is replaced.  Every machine needs the file.
    """
    path = path or default_ranks()

    def encode(texts: pa.Array) -> list:
        made = vocabulary(path).encode(texts)
        offsets = np.cumsum([0, *(len(ids) // 4 for ids in made)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(made), np.int32))]

    return with_columns(docs, ["text"], "ids array<int>", encode, keep)


def decode_bytes(docs: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with decoded, the bytes that the column ids stands for; a null list gives none."""
    path = path or default_ranks()
    return with_columns(docs, ["ids"], "decoded binary", lambda ids: [pa.array(vocabulary(path).decode(ids), pa.binary())], keep)
