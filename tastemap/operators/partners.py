"""Each entity's nearest partners, without a row for every pair.

An entity's partners are all that stand in a list with it, so its task needs each of these lists whole. Entities are
dealt to groups, and a list goes once to every group that has an entity in it, not once per
entity. Lists travel in compressed blocks. A group's task forms the pairs of a few entities at a time, sums them up and keeps the
best, so its memory depends on the lists it holds and not on the pairs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.functions.keys import SIM_DECIMALS

# Entries of lists that one task holds, and pairs (each way) that it forms in all.
ENTRIES_PER_TASK = 12_000_000
PAIRS_PER_TASK = 24_000_000
# Pairs that are in memory at a time.
PAIRS_AT_ONCE = 1_000_000


def partner_tasks(ratings: DataFrame, via: str, cap: int | None = None) -> int:
    """Groups that the entities of ``ratings`` are dealt to, if each ``via`` id keeps at most ``cap`` ratings.

    Repeated ratings count too, so the log before cleaning gives an upper bound with one small aggregate.
    """
    size = F.count(F.lit(1))
    sizes = ratings.groupBy(via).agg((F.least(size, F.lit(cap)) if cap else size).alias("n"))
    found = np.array([(r["n"], r["lists"]) for r in sizes.groupBy("n").agg(F.count(F.lit(1)).alias("lists")).collect()], dtype=float)
    n, lists = found.reshape(-1, 2).T
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, int(np.ceil((lists * n * n).sum() / PAIRS_PER_TASK)))
    while (lists * n * (1 - (1 - 1 / tasks) ** n)).sum() > ENTRIES_PER_TASK:   # a list of n goes to a group with this chance
        tasks += -(-tasks // 8)
    return tasks


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, the lists that have an entity of it, as one compressed table."""
    for batch in batches:
        lengths = batch.column("_ids").value_lengths().to_numpy()
        ids, ratings, groups = (batch.column(c).flatten() for c in ("_ids", "_ratings", "_groups"))
        groups, of_list = groups.to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
        first = np.diff(of_list, prepend=-1) > 0
        for group in np.unique(groups):
            own, sent = groups == group, np.zeros(len(lengths), bool)
            sent[of_list[own]] = True
            at = sent[of_list]
            kept = ids.filter(pa.array(at))
            whole = pa.types.is_integer(kept.type)
            if whole:   # sorted ids lie close together
                kept = pa.array(np.diff(kept.to_numpy(), prepend=kept.type.to_pandas_dtype()(0)))
            table = pa.table({"id": kept, "rating": ratings.filter(pa.array(at)), "own": own[at], "first": first[at]})
            block = io.BytesIO()
            pq.write_table(table, block, compression="zstd", use_dictionary=["rating"] if whole else ["id", "rating"],
                           column_encoding={"id": "BYTE_STREAM_SPLIT"} if whole else None, write_statistics=False)
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([block.getvalue()], pa.binary())],
                                             ["_group", "_block"])


def _read(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """The blocks' distinct ids in order, and per entry its id's place there, its rating, whether it is the group's own and a list's first."""
    ids, columns = [], []
    for batch in batches:
        for block in batch.column("_block"):
            table = pq.read_table(pa.BufferReader(block.as_buffer())).combine_chunks()
            entry = table["id"].combine_chunks()
            if pa.types.is_integer(entry.type):
                entry = pa.array(np.cumsum(entry.to_numpy(), dtype=entry.type.to_pandas_dtype()))
            ids.append(entry.dictionary_encode())
            stars = table["rating"].to_numpy()
            short = stars.astype(np.float32)
            columns.append((short if np.array_equal(short, stars) else stars, table["own"].to_numpy(), table["first"].to_numpy()))
    if not ids:
        return None
    chunks = pa.chunked_array(ids).unify_dictionaries().chunks
    names = chunks[0].dictionary
    order = pc.sort_indices(names)
    place = np.empty(len(names), np.int32)
    place[order.to_numpy()] = np.arange(len(names), dtype=np.int32)
    return names.take(order), np.concatenate([place[c.indices.to_numpy()] for c in chunks]), *map(np.concatenate, zip(*columns))


def _summed(key: np.ndarray, sums: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return key[starts], [np.add.reduceat(s[order], starts) for s in sums]


def _rounded(values: np.ndarray) -> np.ndarray:
    """Rounded half-up as Spark's ``round`` does, which goes by the decimal digits of a double."""
    scaled = np.abs(values) * 10 ** SIM_DECIMALS
    result = np.copysign(np.floor(scaled + 0.5), values) / 10 ** SIM_DECIMALS + 0.0
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        result[i] = float(Decimal(repr(float(values[i]))).quantize(Decimal(1).scaleb(-SIM_DECIMALS), ROUND_HALF_UP))
    return result


def _similarity(measure: str, n: np.ndarray, sxx: np.ndarray, syy: np.ndarray, sxy: np.ndarray, *means: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        if measure == "pearson":
            sx, sy = means
            sxx, syy, sxy = np.maximum(n * sxx - sx * sx, 0.0), np.maximum(n * syy - sy * sy, 0.0), n * sxy - sx * sy
        below = np.sqrt(sxx) * np.sqrt(syy)
        return _rounded(np.where(below == 0, 0.0, sxy / np.where(below == 0, 1.0, below)))


def _nearest(batches: Iterator[pa.RecordBatch], measure: str, k: int, least_common: tuple[int, ...],
             names: list[str]) -> Iterator[pa.RecordBatch]:
    held = _read(batches)
    if held is None:
        return
    ids, place, stars, own, first = held
    size, begins = len(ids), np.flatnonzero(first)
    lengths = np.diff(begins, append=len(place))
    mine = np.flatnonzero(own)
    mine = mine[np.argsort(place[mine], kind="stable")]
    lists = np.searchsorted(begins, mine, "right") - 1
    ends = np.cumsum(lengths[lists])

    def ranked(key: np.ndarray, sums: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        a, b = np.divmod(key, size)
        score, common = _similarity(measure, *sums), sums[0].astype(np.int64)
        for least in least_common:
            kept = np.flatnonzero((a != b) & (common >= least))
            kept = kept[np.lexsort((-common[kept], -score[kept], a[kept]))]   # stable, and b ascends already
            owner = a[kept]
            new = np.flatnonzero(np.diff(owner, prepend=-1))
            rank = np.arange(len(kept)) - np.repeat(new, np.diff(new, append=len(kept))) + 1
            kept, rank = kept[rank <= k], rank[rank <= k]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(a[kept])), pa.array(rank, pa.int32()), ids.take(pa.array(b[kept])), pa.array(score[kept]),
                pa.array(common[kept]), pa.array(np.full(len(kept), least), pa.int32())], names)

    rest, low = None, 0
    while low < len(mine):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        n = lengths[lists[low:high]]
        at = np.arange(n.sum()) + np.repeat(begins[lists[low:high]] - (np.cumsum(n) - n), n)
        x, y = np.repeat(stars[mine[low:high]], n).astype(float), stars[at].astype(float)
        sums = [np.ones(len(at)), x * x, y * y, x * y, *((x, y) if measure == "pearson" else ())]
        key, sums = _summed(np.repeat(place[mine[low:high]].astype(np.int64) * size, n) + place[at], sums)
        if rest:
            key, sums = _summed(np.concatenate([rest[0], key]), [np.concatenate(both) for both in zip(rest[1], sums)])
        # The last entity may have more lists to come.
        cut = np.searchsorted(key, place[mine[high - 1]] * np.int64(size)) if high < len(mine) else len(key)
        rest = key[cut:], [s[cut:] for s in sums]
        yield from ranked(key[:cut], [s[:cut] for s in sums])
        low = high


def nearest_partners(ratings: DataFrame, entity: str, via: str, k: int = 50, measure: str = "cosine",
                     tasks: int | None = None, least_common: tuple[int, ...] = (1,)) -> DataFrame:
    """Per entity, its ``k`` partners of highest similarity, then n_common, then lowest id.

    Columns: ``<entity>, rank, neighbor_id, sim`` (or ``pearson``)``, n_common, min_common``. Partners share a ``via`` id, and
    similarities are those of ``tastemap.operators.similarity``. For each of ``least_common`` (min_common), partners
    with fewer co-ratings don't count. ``tasks``: see ``partner_tasks``, which by default counts ``ratings``.
    """
    tasks = tasks or partner_tasks(ratings, via)
    senders = max(ratings.sparkSession.sparkContext.defaultParallelism, tasks // 8)
    listed = F.sort_array(F.collect_list(F.struct(entity, "rating"))).alias("_l")
    lists = (ratings.where(F.col(via).isNotNull() & F.col(entity).isNotNull()).groupBy(via).agg(listed)
             .where(F.size("_l") > 1).select(via, F.col(f"_l.{entity}").alias("_ids"), F.col("_l.rating").alias("_ratings"))
             .repartition(senders, via)
             .select("_ids", "_ratings", F.transform("_ids", lambda i: F.pmod(F.hash(i), F.lit(tasks))).alias("_groups")))
    kind = ratings.schema[entity].dataType
    score = "pearson" if measure == "pearson" else "sim"
    schema = T.StructType([T.StructField(entity, kind), T.StructField("rank", T.IntegerType()), T.StructField("neighbor_id", kind),
                           T.StructField(score, T.DoubleType()), T.StructField("n_common", T.LongType()),
                           T.StructField("min_common", T.IntegerType())])
    nearest = partial(_nearest, measure=measure, k=k, least_common=least_common, names=schema.names)
    return lists.mapInArrow(_blocks, "_group int, _block binary").repartitionById(tasks, "_group").mapInArrow(nearest, schema)
