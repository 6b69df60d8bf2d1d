"""Pack tokenised documents into fixed-length training sequences by best fit over length counts."""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderline.llm.text import id_of, words_of
from orderline.sources.workspace import ensure_checkpoint_dir

CAPACITY = 4096
END_ID = 1
RANKS = 1 << 44  # above any number of pieces of one length
MEMO_ENTRIES = 400_000  # per memo
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\U0010ffff]+|[0-9]|[\x00-/:-`{-\x7f]+")  # all characters above ASCII are letters here
_PIECE_SCHEMA = "doc_id string, piece int, start long, length long, ids_crc32 long"


class _Memo(dict):
    """Remembers what ``make`` gives; when it is full, entries used since the last time it was full stay within reach."""

    def __init__(self, make, entries: int = MEMO_ENTRIES // 2):
        self.make, self.entries, self.older = make, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of whole texts, as packed little-endian 32-bit numbers, from a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so a text's
    ids are those of its words in turn, and each distinct word is tokenised
    once.  Words of ASCII characters and of letters that the tokenizer only
    lower-cases are cut into pieces here, and each distinct piece is
    tokenised once.  All others go through the tokenizer's own steps.  Words
    that hold the name of an added token, such as ``<|endoftext|>``, go
    through the whole tokenizer, which gives that token's own id.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._encode, self._normalize, self._split, self._merge = tokenizer.encode, tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, {*names, *map(self._normalize, names)})) or r"(?!)")
        self._lower = _Memo(self._lower_letter)
        self._piece = _Memo(self._piece_ids)
        self._word = _Memo(self._word_ids)

    def _lower_letter(self, code: int) -> str:
        """A character in lower case; a space if it is neither ASCII nor what the tokenizer takes for a letter."""
        low = self._normalize(chr(code))
        return low if code < 128 or len(self._split(f"a{low}a")) == 1 else " "

    def _piece_ids(self, piece: str) -> bytes:
        parts = [piece] if piece.isascii() else [p for p, _ in self._split(piece)]
        return _packed([t.id for p in parts for t in self._merge(p)])

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        normal = text.lower() if text.isascii() else text.translate(self._lower) if is_normalized("NFC", text) else " "
        plain = normal.isprintable() and " " not in normal
        if not plain:
            normal = self._normalize(text)
        if self._added.search(normal) or not plain and self._added.search(text):
            return _packed(self._encode(text, add_special_tokens=False).ids)
        if plain:
            return b"".join([self._piece[p] for p in _PIECES.findall(normal)])
        return _packed([t.id for p, _ in self._split(normal) for t in self._merge(p)])

    def ids(self, text: str | None) -> bytes:
        return b"".join(map(self._word.__getitem__, words_of(text)))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, so that its memos last over tasks."""
    return WordTokenizer(definition)


def read_file(spark: SparkSession, path: str) -> str:
    """A small text file that any of Spark's file systems holds."""
    return spark.read.text(path, wholetext=True).first()[0]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and an end id, cut where they exceed ``capacity``."""
    definition = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, tokenizer_path))  # one vocabulary, a few MB

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = _tokenizer(definition.value), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = tokenizer.ids(text) + end
                for i in range(0, len(ids), 4 * capacity):
                    part = ids[i : i + 4 * capacity]
                    rows.append((doc_id, i // (4 * capacity), i // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(cut, _PIECE_SCHEMA).withColumn("doc_id", id_of(F.col("doc_id"), docs))


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces of each length, longest first, each in the fullest sequence that it fits.

    Sequences with equal room are one group, so the work depends on the
    number of distinct lengths, not of pieces.  A row gives ``pieces`` pieces
    of ``length``, from rank ``first`` on, to sequences from ``sequence`` on:
    ``each`` of them side by side in a sequence, from ``offset`` on.
    """
    rooms: list[int] = []  # room left in open sequences, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, number of sequences
    runs, fresh = [], 0

    def put(room: int, start: int, n: int) -> None:
        if room and n:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((start, n))

    for length in sorted(counts, reverse=True):
        left, first = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                start, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, start, n = capacity, fresh, -(-left // (capacity // length))
                fresh += n
            each = min(room // length, left)
            used = min(n, left // each)
            runs.append((length, first, used * each, each, start, capacity - room))
            put(room, start + used, n - used)
            put(room - each * length, start, used)
            first, left = first + used * each, left - used * each
    return pd.DataFrame(runs, columns=["length", "first", "pieces", "each", "sequence", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` per piece of every document.

    The plan is made from the number of pieces of each length (at most
    ``capacity`` numbers).  A piece takes the slot of its rank among those of
    its length; ranks are counted in many small groups whose sizes are then
    added up, so that no length is gathered in one task.  Null and empty texts
    are one end id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_path, capacity, end_id).checkpoint()
    groups = 64 + pieces.count() // 20_000
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = plan_best_fit({r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    slots = docs.sparkSession.sparkContext.broadcast(plan.assign(key=plan.length * RANKS + plan["first"]).sort_values("key", ignore_index=True))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = slots.value
        run = runs.iloc[np.searchsorted(runs.key.to_numpy(), length.to_numpy() * RANKS + rank.to_numpy(), side="right") - 1]
        place = rank.to_numpy() - run["first"].to_numpy()
        return pd.DataFrame({"sequence_id": run.sequence.to_numpy() + place // run["each"].to_numpy(), "offset": run.offset.to_numpy() + place % run["each"].to_numpy() * length.to_numpy()})

    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("within", within).join(sizes.select("length", "salt", before.alias("before")), ["length", "salt"])
    placed = ranked.withColumn("slot", slot("length", F.col("before") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset")
