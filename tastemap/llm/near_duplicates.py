"""Join documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH texts. Every document has a signature of 120
hashes. Each trie sorts the signatures, read from a place of its own, so documents
with a long common prefix are neighbours there. The steps:

1. Documents with equal shingle sets are one text from here on, represented by
   the smallest id.
2. Each text starts with a long prefix. Where another text shares it and nearly all
   other hashes, that text leads it and its search is over. For the others the
   prefix is shortened step by step, down to the longest one that
   similar texts share in some trie with the target recall.
3. At that last prefix every text counts for its leader, so a crowd of near copies
   meets others as a few leaders. Leaders that meet are compared by their whole
   signatures, with an allowance for the texts they lead, and linked if those may be similar.
4. Components of all links are small neighbourhoods. In each of them, all pairs
   are verified exactly on their shingle sets, read once from the texts.
5. Components of the verified links are the classes.

Pairs are counted inside tasks and never become rows. A trie node or a
neighbourhood too large for a task is dealt in blocks, one task for every two
blocks, so no group has to fit in one task and none is cut short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import connected_components
from tastemap.llm.words import NOTHING, Words, map_texts, text_chunks
from tastemap.session import materialize

SHINGLE = 5
SIMILAR = 0.8
TREES = 24
DEPTH = 5
RECALL = 0.99999
LONG_PREFIXES = (40, 20, 10)
LED = 0.1  # the largest share of unequal hashes between a text and its leader
BLOCK_ROWS = 2_000

_random = np.random.default_rng(7)
MASKS = _random.integers(0, 2 ** 64, TREES * DEPTH, dtype=np.uint64)
FACTORS = _random.integers(0, 2 ** 64, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)


def prefix_length(similar: float = SIMILAR, recall: float = RECALL) -> int:
    """The longest prefix that pairs of this similarity share in some trie with the target recall."""
    return next((d for d in range(DEPTH, 0, -1) if 1 - (1 - similar ** d) ** TREES >= recall), 1)


def likely_share(similar: float = SIMILAR) -> float:
    """The share of equal hashes from which texts may be this similar: 5.5 standard deviations below it."""
    return max(0.0, similar - 5.5 * (similar * (1 - similar) / (TREES * DEPTH)) ** 0.5)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, and where each text's begin.

    A text of fewer than five words has one shingle of all its words. A text
    without words has one that depends on its bytes, so only equal ones are alike.
    """
    words = Words(data, bounds)
    counts = np.diff(words.first)
    grams = words.grams(SHINGLE)
    whole = np.flatnonzero(grams != NOTHING)
    values = [grams[whole]]
    owners = [np.searchsorted(words.first, whole, side="right") - 1]
    for k in range(1, SHINGLE):
        short = np.flatnonzero(counts == k)
        values.append(words.grams(k)[words.first[short]])
        owners.append(short)
    bare = np.flatnonzero(counts == 0)
    values.append(np.array([hash_bytes(data[bounds[i]:bounds[i + 1]].tobytes()) for i in bare], dtype=np.uint64))
    owners.append(bare)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(values)[order], np.searchsorted(owner[order], np.arange(len(bounds)))


def hash_bytes(body: bytes) -> int:
    """A 64-bit hash that every process computes alike."""
    total = 14695981039346656037
    for c in body:
        total = (total ^ c) * 1099511628211 % 2 ** 64
    return total


def _signatures(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    values, first = shingles(data, bounds)
    begin = first[:-1]
    mins = np.empty((len(begin), TREES * DEPTH), dtype=np.uint32)
    for i, (mask, factor) in enumerate(zip(MASKS, FACTORS)):
        mins[:, i] = np.minimum.reduceat((values ^ mask) * factor, begin) >> np.uint64(32)
    keys = []
    for i in range(len(begin)):  # equal sets, not only equal texts, are one text
        unique = np.unique(values[first[i]:first[i + 1]])
        keys.append(unique.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(unique * FACTORS[0] ^ unique >> np.uint64(29)).tobytes())
    return [pa.array(keys, pa.binary()), pa.array([row.tobytes() for row in mins], pa.binary())]


def led_texts(sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's leader among these signatures, and how far the texts it leads are from it.

    A text without a leader is its own. Distances are shares of unequal hashes. They obey
    the triangle inequality, so a text is at most the returned distance nearer to
    one that is led than to its leader.
    """
    leader, reach = np.arange(len(sign)), np.zeros(len(sign))
    for trie in range(0, TREES, 4):
        rows = np.flatnonzero(leader == np.arange(len(sign)))
        turned = np.ascontiguousarray(np.roll(sign[rows], -trie * DEPTH, axis=1)[:, :LONG_PREFIXES[0]])
        order = np.argsort(turned.view(f"V{turned.shape[1] * 4}").ravel(), kind="stable")
        rows, turned = rows[order], turned[order]
        for length in LONG_PREFIXES:
            # The first text of each trie node leads those of the node that are near enough.
            opens = np.ones(len(rows), dtype=bool)
            opens[1:] = (turned[1:, :length] != turned[:-1, :length]).any(axis=1)
            first = rows[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
            other = np.flatnonzero(~opens)
            away = (sign[rows[other]] != sign[first[other]]).mean(axis=1) + reach[rows[other]]
            other, away = other[away <= LED], away[away <= LED]
            leader[rows[other]] = first[other]
            np.maximum.at(reach, first[other], away)
            free = np.ones(len(rows), dtype=bool)
            free[other] = False
            rows, turned = rows[free], turned[free]
    while (leader != leader[leader]).any():  # a leader may have found one of its own later
        leader = leader[leader]
    return leader, reach


def _with_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sign = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32)
            leader, reach = led_texts(sign.reshape(batch.num_rows, -1))
            yield batch.append_column("leader", batch.column("text_id").take(pa.array(leader))).append_column("reach", pa.array(reach))


def in_blocks(members: DataFrame, group: str, member: str, size: str) -> DataFrame:
    """Deal each group's members to blocks of about 2,000 and repeat them for every two blocks.

    Adds ``task`` (which two blocks of which group) and ``block``. A group of
    one block has one task. ``size`` is the column with the group's row count.
    """
    blocks = F.ceil(F.col(size) / BLOCK_ROWS).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    mates = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col(group), F.least(F.col("block"), other), F.greatest(F.col("block"), other)))
    return dealt.select("*", F.explode(mates).alias("task"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows are split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
        if held and keys[0] != held[-1].column(key)[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def lowest_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` rows, the first row that it is linked to over any number of links."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if (root == before).all():
            return root


def _by_task(rows: DataFrame, describe: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    def run(batches):
        for table in whole_groups(batches, "task"):
            yield from describe(table).to_batches()
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)


def _likely_links(share: float) -> Callable[[pa.Table], pa.Table]:
    """Link every member to the first one it may be similar to, over any number of steps."""
    def describe(table: pa.Table) -> pa.Table:
        task, block = table["task"].to_numpy(), table["block"].to_numpy()
        sign = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(len(task), -1)
        reach = table["reach"].to_numpy()
        a, b, end = [], [], np.searchsorted(task, task, side="right")
        alone = np.zeros(len(task), dtype=bool)  # with one block in a task, its own pairs are compared there
        for begin in np.unique(np.searchsorted(task, task)):
            alone[begin:end[begin]] = (block[begin:end[begin]] == block[begin]).all()
        row, step = np.arange(len(task)), 1
        while len(row := row[row + step < end[row]]):
            for part in np.array_split(row, len(row) // 20_000 + 1):
                part = part[alone[part] | (block[part] != block[part + step])]
                equal = (sign[part] == sign[part + step]).mean(axis=1)
                near = part[equal + reach[part] + reach[part + step] >= share - 1e-9]
                a.append(near)
                b.append(near + step)
            step += 1
        root = lowest_linked(np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b]), len(task))
        linked = np.flatnonzero(root != np.arange(len(task)))
        return pa.table({"a": table["text_id"].take(pa.array(linked)), "b": table["text_id"].take(pa.array(root[linked]))})
    return describe


def _similar_links(similar: float) -> Callable[[pa.Table], pa.Table]:
    """Count each text's similar texts exactly, and link it to the first of them."""
    def describe(table: pa.Table) -> pa.Table:
        task, block = table["task"].to_numpy(), table["block"].to_numpy()
        sets = []
        for _, _, data, bounds in text_chunks(table["body"].combine_chunks()):
            values, first = shingles(data, bounds)
            sets += [np.unique(values[i:j]) for i, j in zip(first, first[1:])]
        links, root = np.zeros(len(task), dtype=np.int64), np.arange(len(task))
        for begin in np.unique(np.searchsorted(task, task)):
            end = int(np.searchsorted(task, task[begin], side="right"))
            near = similar_pairs(sets[begin:end], similar)
            if len(set(block[begin:end])) > 1:
                near &= block[begin:end, None] != block[None, begin:end]
            links[begin:end] = near.sum(axis=1)
            a, b = np.nonzero(np.triu(near))
            root[begin:end] = begin + lowest_linked(a, b, end - begin)
        ids = table["text_id"]
        return pa.table({"text_id": ids, "n_links": pa.array(links), "linked": ids.take(pa.array(root))})
    return describe


def _random_marks(n: int) -> np.ndarray:
    """A random number for each set: their sums tell groups of sets apart."""
    return np.random.default_rng(11).integers(0, 2 ** 64, n, dtype=np.uint64)


def similar_pairs(sets: list[np.ndarray], similar: float) -> np.ndarray:
    """Which of some sets (sorted arrays) have at least this Jaccard similarity, none with itself.

    Values that the same sets hold are counted together, so near copies cost
    by their differences, not by their length.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    value, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = np.bincount(which, minlength=len(value)) > 1
    column = (np.cumsum(shared) - 1)[which]
    keep = shared[which]
    column, owner = column[keep], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    held_by = np.add.reduceat(_random_marks(n)[owner], np.flatnonzero(np.diff(column, prepend=-1))) if len(column) else np.zeros(0)
    _, kind, weight = np.unique(held_by, return_index=True, return_counts=True)
    place = np.full(len(held_by), -1)
    place[np.sort(kind)] = np.arange(len(kind))
    weight = weight[np.argsort(kind)].astype(np.float32)
    owner, column = owner[place[column] >= 0], place[column][place[column] >= 0]
    common, width = np.zeros((n, n), dtype=np.float32), 2_048
    for low in range(0, len(weight), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((n, len(weight[low:low + width])), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        common += (has * weight[low:low + width]) @ has.T
    near = common >= similar * (sizes[:, None] + sizes[None, :] - common.astype(np.float64)) - 1e-6
    np.fill_diagonal(near, False)
    return near


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """One row per document: ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest id reachable over links; ``n_copies`` the
    number of rows with an equal shingle set, itself included; ``n_links`` the number
    of different texts at least ``similar`` to it. Null counts as an empty text, and
    texts without words are alike only if equal. Texts of any length are read whole. Repeated
    rows are each returned and each counted in ``n_copies``. Rows with a null id are left out, since
    nothing could refer to them. Other columns, whatever their names, are not read.
    """
    signed = materialize(map_texts(docs.where(F.col(key).isNotNull()), [key], text, "shingle_key binary, signature binary",
                                   _signatures).withColumnRenamed(key, "doc"), "signatures")
    # Equal shingle sets have equal signatures, so any of them will do.
    texts = materialize(signed.groupBy("shingle_key").agg(
        F.min("doc").alias("text_id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")).mapInArrow(
        _with_leaders, f"shingle_key binary, {_ids(signed, 'text_id')}, n_copies bigint, signature binary, "
                       f"{_ids(signed, 'leader')}, reach double"), "texts")

    depth, part = prefix_length(similar), 4 * DEPTH
    nodes = texts.select("leader", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(
        t, F.substring("signature", t * part + 1, F.lit(4 * depth))))).alias("node"))
    shared = nodes.groupBy("node").agg(F.min("leader").alias("a"), F.max("leader").alias("b")).where("a != b").select("node")
    meetings = materialize(nodes.join(shared, "node").distinct(), "meetings")
    leaders = texts.where("text_id = leader").select("text_id", "signature", "reach")
    members = (meetings.join(meetings.groupBy("node").agg(F.count("*").alias("size")), "node")
               .withColumnRenamed("leader", "text_id").join(leaders, "text_id"))
    met = _by_task(in_blocks(members, "node", "text_id", "size").select("task", "block", "text_id", "signature", "reach"),
                   _likely_links(likely_share(similar)), _ids(signed, "a", "b"))
    likely = met.union(texts.where("text_id != leader").select("text_id", "leader"))

    near = connected_components(likely, "a", "b")
    near = near.join(near.groupBy("root").agg(F.count("*").alias("size")), "root")
    # Both sides grow with the corpus, so the texts are always joined by a shuffle, never by a broadcast.
    bodies = docs.select(F.col(key).alias("id"), F.col(text).alias("body")).hint("merge")
    checked = in_blocks(near.join(bodies, "id"), "root", "id", "size").select("task", "block", F.col("id").alias("text_id"), "body")
    verified = materialize(_by_task(checked, _similar_links(similar), f"{_ids(signed, 'text_id')}, n_links bigint, {_ids(signed, 'linked')}"),
                           "verified-links")

    classes = connected_components(verified.where("text_id != linked"), "text_id", "linked")
    counts = verified.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    described = (texts.join(counts, "text_id", "left").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
                 .select("shingle_key", "n_copies", F.coalesce("root", "text_id").alias("class_id"),
                         F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return signed.select("doc", "shingle_key").join(described, "shingle_key").select(
        F.col("doc").alias(key), "class_id", "n_copies", "n_links")


def _ids(signed: DataFrame, *names: str) -> str:
    kind = signed.schema["doc"].dataType.simpleString()
    return ", ".join(f"{n} {kind}" for n in names)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document of every class of near duplicates, with its own columns.

    Of rows that repeat an id and a text, one stays. Rows with a null id all stay, since they are not compared.
    """
    first = similar_documents(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    # Joined by a shuffle, the rows of an id already lie together when repeated ones are dropped.
    kept = docs.join(first.hint("merge"), key, "left_semi").dropDuplicates([key, text])
    return docs.where(F.col(key).isNull()).unionByName(kept)
