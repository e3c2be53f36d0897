"""Encode texts with a byte-level BPE vocabulary, and decode them.

The split pattern cuts texts into pieces that are encoded on their own, and the
same pieces come up again and again. So each distinct piece is encoded once:

1. Texts are split, a few megabytes to a block. A block lists its distinct
   pieces and, for every position, which of them stands there.
2. The lists are shuffled by piece. Each piece is encoded once for all blocks.
3. The ids return to their blocks and are put in the pieces' positions.

Blocks bound what a task holds, and only a block's distinct pieces are shuffled,
not every occurrence. Decoding looks every id up in the vocabulary's table of bytes.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# \s stands for Unicode white space only, without the separators 1C to 1F.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
BLOCK_CHARS = 8_000_000
COLUMNS = ["target", "block", "part", "keys", "counts", "body"]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base-64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def encoder(path_key: str, ranks: tuple) -> tiktoken.Encoding:
    """The encoder of a vocabulary, made once per process."""
    return tiktoken.Encoding(path_key, pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens={})


def packed(body: bytes) -> bytes:
    return zstandard.compress(body, 3)


def packed_numbers(values: np.ndarray) -> bytes:
    """32-bit numbers, all their lowest bytes first, then the next: alike bytes pack better together."""
    return packed(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpacked_numbers(body: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(body), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _split_blocks(parts: int):
    """Cut rows of (key, text) into blocks. Each becomes a text row and up to ``parts`` piece rows.

    A piece's hash decides its part, so equal pieces of all blocks meet in one
    part. Within it, frequent pieces come first. The text row holds the pieces'
    numbers, index * parts + part: frequent pieces have small numbers, which pack well.
    """
    def run(batches):
        task, number = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            texts, row = batch.column(1), 0
            while row < len(texts):
                known: dict[str, int] = defaultdict(lambda: len(known))
                first, counts, places, size = row, [], [], 0
                while row < len(texts) and (size < BLOCK_CHARS or row == first):
                    text = texts[row].as_py() or ""
                    found = PIECE.findall(text)
                    places.append(np.fromiter(map(known.__getitem__, found), np.uint32, len(found)))
                    counts.append(len(found))
                    size += len(text)
                    row += 1
                places = np.concatenate(places)
                pieces = [p.encode() for p in known]
                part = np.array([zlib.crc32(p) % parts for p in pieces], dtype=np.int64)
                order = np.lexsort((-np.bincount(places, minlength=len(pieces)), part))
                begin = np.searchsorted(part[order], np.arange(parts + 1))
                place = np.empty(len(pieces), dtype=np.uint32)
                place[order] = (np.arange(len(pieces)) - begin[part[order]]) * parts + part[order]
                used = np.flatnonzero(np.diff(begin))
                block, rows = task + number, 1 + len(used)
                bodies = [packed_numbers(place[places])]
                # The byte FF never occurs in UTF-8.
                bodies += [packed(b"\xff".join(pieces[i] for i in order[begin[p]:begin[p + 1]])) for p in used]
                keys = batch.column(0).slice(first, row - first)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block, *used.tolist()], pa.int64()), pa.array([block] * rows, pa.int64()),
                    pa.array([-1, *used.tolist()], pa.int32()), pa.ListArray.from_arrays([0, *[len(keys)] * rows], keys),
                    pa.array([counts, *[[]] * (rows - 1)], pa.list_(pa.int32())), pa.array(bodies, pa.binary())], COLUMNS)
                number += 1
    return run


def _encode_pieces(sent):
    """Turn the pieces of piece rows into their ids; each distinct piece is encoded once."""
    def run(batches):
        encoding, known = encoder(*sent.value), {}

        def ids_of(piece: bytes) -> bytes:
            if piece not in known:
                known[piece] = np.array(encoding.encode_ordinary(piece.decode()), "<u4").tobytes()
            return known[piece]

        for batch in batches:
            bodies = []
            for part, body in zip(batch.column(2).to_pylist(), batch.column(5)):
                body = body.as_py()
                if part >= 0:
                    ids = [ids_of(p) for p in zstandard.decompress(body).split(b"\xff")]
                    sizes = np.array([len(ids), *(len(i) // 4 for i in ids)], "<u4")
                    body = packed(sizes.tobytes() + b"".join(ids))
                bodies.append(body)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(bodies, pa.binary())], COLUMNS)
    return run


def _put_together(parts: int, names: list[str]):
    """Rows of (key, tokens) from a block's text row and its encoded piece rows, in this order."""
    def tokens(text: dict, pieces: list[tuple[int, bytes]]) -> pa.RecordBatch:
        place = unpacked_numbers(text["body"]).astype(np.int64)
        longest = int(place.max()) // parts + 1 if len(place) else 0
        sizes, start, flat, total = np.zeros(longest * parts, np.int64), np.zeros(longest * parts, np.int64), [], 0
        for part, body in pieces:
            numbers = np.frombuffer(zstandard.decompress(body), "<u4")
            count = int(numbers[0])
            size = numbers[1:count + 1].astype(np.int64)
            at = np.arange(count) * parts + part
            sizes[at], start[at] = size, total + np.cumsum(size) - size
            flat.append(numbers[count + 1:])
            total += len(flat[-1])
        flat = np.concatenate(flat) if flat else np.zeros(0, "<u4")
        texts = np.concatenate([[0], np.cumsum(text["counts"])]).astype(np.int64)
        out = []
        for begin, end in zip(texts, texts[1:]):
            own = place[begin:end]
            size = sizes[own]
            ids = flat[np.repeat(start[own] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            out.append(ids.astype("<u4").tobytes())
        return pa.RecordBatch.from_arrays([text["keys"], pa.array(out, pa.binary())], names)

    def run(batches):
        text, pieces = None, []
        for batch in batches:
            for row, part in enumerate(batch.column(2).to_pylist()):
                if part < 0:
                    if text:
                        yield tokens(text, pieces)
                    text, pieces = {"keys": batch.column(3)[row].values, "counts": batch.column(4)[row].as_py(),
                                    "body": batch.column(5)[row].as_py()}, []
                else:
                    pieces.append((part, batch.column(5)[row].as_py()))
        if text:
            yield tokens(text, pieces)
    return run


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and ``tokens``, its ids as little-endian 32-bit integers.

    ``vocabulary`` is the path of a rank file that the calling process can read.
    Null counts as an empty text, which has no tokens. Special tokens are ordinary text.
    Distinct pieces are dealt to as many parts as there are shuffle partitions.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((vocabulary, tuple(read_ranks(vocabulary).items())))
    parts, kind = int(spark.conf.get("spark.sql.shuffle.partitions")), docs.schema[key].dataType.simpleString()
    schema = f"target bigint, block bigint, part int, keys array<{kind}>, counts array<int>, body binary"
    blocks = docs.select(key, text).mapInArrow(_split_blocks(parts), schema)
    encoded = blocks.repartition("target").mapInArrow(_encode_pieces(sent), schema)
    return encoded.repartition("block").sortWithinPartitions("block", "part").mapInArrow(
        _put_together(parts, [key, "tokens"]), f"`{key}` {kind}, tokens binary")


def decode(encoded: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``: the bytes of the tokens. An id that the vocabulary lacks fails."""
    ranks = read_ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(table)
    names = encoded.columns
    at = names.index(tokens)

    def run(batches):
        for batch in batches:
            of = sent.value.__getitem__
            for row in range(0, batch.num_rows, 500):  # some megabytes at a time
                part = batch.slice(row, 500)
                texts = [b"".join(map(of, np.frombuffer(t or b"", "<u4").tolist())) for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    outer = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{outer}, decoded binary")


def round_trip_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its token count and digests of its ids and of the text decoded from them."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
