"""Item-item cosine and item-based recommendations kept current from the feed.

Each epoch of the feed stream changes the current ratings of some users
(new pairs or re-ratings). Cosine similarities are functions of additive
pair moments (n, Σx, Σy, Σx², Σy², Σxy), so an epoch only has to
subtract the pair contributions of the affected users' previous capped
ratings and add those of their new ones. The epoch's signed moment deltas
are written to its own folder; the similarity table is their sum. Star
ratings make every moment exact in floating point, so deltas cancel exactly
and the maintained table equals a full recomputation.

State lives in three epoch-folder tables under the output root:

* ``current/batch_id=N`` - the epoch's latest line per (user, item)
* ``deltas/batch_id=N``  - the epoch's signed pair moments
* ``lists/batch_id=N``   - re-ranked top-10 lists of affected users, with a
  marker row per affected user so a list that became empty replaces the old

An epoch reads only earlier epochs' folders, so a replayed epoch computes
and rewrites exactly the same rows.

Every ``compact_every`` epochs the state is compacted: the resolved current
ratings, the summed moments and the newest lists as of that epoch are
written to a fresh folder and then committed with a marker that names it. Readers start from the newest committed
snapshot and add only the epochs after it, so the work per epoch does not
grow with the length of the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.keys import DEFAULT_SEED
from tastemap.operators.interactions import cap_interactions
from tastemap.operators.neighbors import top_neighbors
from tastemap.operators.ranking import exclude_rated, top_n_per_user
from tastemap.operators.scoring import item_cf_scores, scoring_tasks
from tastemap.operators.similarity import cosine_from_moments, pair_moments
from tastemap.session import scratch_path
from tastemap.sources.tables import table_path
from tastemap.streaming.feed import (
    commit_snapshot, new_snapshot_folder, newest_snapshot, read_epochs, read_feed_stream,
    run_to_end, valid_stream, with_trigger)

CURRENT_SCHEMA = ("user_id bigint, item_id bigint, "
                  "latest struct<ts:bigint,offset:bigint,rating:double>")
DELTA_SCHEMA = ("item_a bigint, item_b bigint, n_common bigint, sx double, sy double, "
                "sxx double, syy double, sxy double")
LISTS_SCHEMA = "user_id bigint, rank int, item_id bigint, score double"
_MOMENTS = ["n_common", "sx", "sy", "sxx", "syy", "sxy"]
COMPACT_EVERY = 10


class _State:
    """Readers of the epoch tables and snapshots under one state root.

    While ``epoch`` is being written, only snapshots older than it are read: a
    replayed epoch never reads what it is about to replace.
    """

    def __init__(self, spark: SparkSession, root: str, epoch: int | None = None):
        self.spark, self.root, self.epoch = spark, root, epoch

    def _table(self, name: str, schema: str, upto: int | None) -> DataFrame:
        snap = newest_snapshot(self.spark, f"{self.root}/snapshots", self.epoch)
        epochs = read_epochs(self.spark, f"{self.root}/{name}", schema)
        if upto is not None:
            epochs = epochs.where(F.col("batch_id") <= upto)
        if snap is None:
            return epochs
        old = self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{snap['folder']}/{name}")
        return old.unionByName(epochs.where(F.col("batch_id") > snap["batch_id"]))

    def current(self, upto: int | None = None) -> DataFrame:
        """Latest line per (user, item) over epochs ≤ ``upto`` (all if None), with batch_id."""
        return self._table("current", CURRENT_SCHEMA, upto)

    def deltas(self, upto: int | None = None) -> DataFrame:
        return self._table("deltas", DELTA_SCHEMA, upto)

    def lists(self, upto: int | None = None) -> DataFrame:
        return self._table("lists", LISTS_SCHEMA, upto)

    def compact(self, with_lists: bool) -> None:
        """Write and commit the snapshot of everything up to the epoch at hand."""
        upto, base = self.epoch, f"{self.root}/snapshots"
        folder = new_snapshot_folder(base, upto)
        (self.current(upto).groupBy("user_id", "item_id")
         .agg(F.max("latest").alias("latest"), F.max("batch_id").alias("batch_id"))
         .write.parquet(f"{folder}/current"))
        (self.deltas(upto).groupBy("item_a", "item_b").agg(*[F.sum(m).alias(m) for m in _MOMENTS])
         .where(F.greatest(*[F.abs(F.col(m)) for m in _MOMENTS]) != 0)
         .withColumn("batch_id", F.lit(upto).cast("bigint")).write.parquet(f"{folder}/deltas"))
        if with_lists:
            newest_lists(self.lists(upto), keep_markers=False).write.parquet(f"{folder}/lists")
        commit_snapshot(self.spark, base, upto, folder)


def newest_lists(lists: DataFrame, keep_markers: bool = True) -> DataFrame:
    """Rows of each user's newest epoch; the marker rows optionally dropped."""
    newest = lists.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    rows = lists.join(newest, ["user_id", "batch_id"], "left_semi")
    return rows if keep_markers else rows.where(F.col("rank").isNotNull())


def _resolve_current(current: DataFrame) -> DataFrame:
    """One row per (user, item): the latest line over all epochs, as a rating row."""
    return (current.groupBy("user_id", "item_id").agg(F.max("latest").alias("latest"))
            .select("user_id", "item_id", F.col("latest.rating").alias("rating")))


def _signed(moments: DataFrame, sign: int) -> DataFrame:
    return moments.select("item_a", "item_b", *[(F.col(m) * sign).alias(m) for m in _MOMENTS])


def moment_deltas(old_ratings: DataFrame, new_ratings: DataFrame, cap: int,
                  seed: int) -> DataFrame:
    """Signed pair moments turning the old capped ratings into the new ones."""
    old = pair_moments(cap_interactions(old_ratings, "user_id", cap, seed), "item_id", "user_id")
    new = pair_moments(cap_interactions(new_ratings, "user_id", cap, seed), "item_id", "user_id")
    summed = (_signed(new, 1).unionByName(_signed(old, -1))
              .groupBy("item_a", "item_b").agg(*[F.sum(m).alias(m) for m in _MOMENTS]))
    return summed.where(F.greatest(*[F.abs(F.col(m)) for m in _MOMENTS]) != 0)


def read_similarities(spark: SparkSession, root: str) -> DataFrame:
    """The maintained cosine table: item_a, item_b, sim, n_common."""
    moments = (_State(spark, root).deltas().groupBy("item_a", "item_b")
               .agg(*[F.sum(m).alias(m) for m in _MOMENTS])
               .where(F.col("n_common") > 0))
    return cosine_from_moments(moments, "item_id")


def read_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's newest list: user_id, rank, item_id, score."""
    return (newest_lists(_State(spark, root).lists()).where(F.col("rank").isNotNull())
            .drop("batch_id"))


def epoch_processor(root: str, cap: int = 500, k: int = 50, n: int = 10,
                    seed: int = DEFAULT_SEED, with_lists: bool = False,
                    compact_every: int = COMPACT_EVERY):
    """foreachBatch function maintaining similarities (and optionally top-n lists)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        state = _State(batch.sparkSession, root, batch_id)
        latest = (batch.groupBy("user_id", "item_id")
                  .agg(F.max(F.struct("ts", "offset", "rating")).alias("latest"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            users = latest.select("user_id").distinct()
            before = (state.current(batch_id - 1).drop("batch_id")
                      .join(users, "user_id", "left_semi"))
            old = _resolve_current(before)
            new = _resolve_current(before.unionByName(latest))
            deltas = moment_deltas(old, new, cap, seed)
            latest.write.mode("overwrite").parquet(f"{root}/current/batch_id={batch_id}")
            deltas.write.mode("overwrite").parquet(f"{root}/deltas/batch_id={batch_id}")
            if with_lists:
                _refresh_lists(state, batch_id, users, cap, k, n, seed)
            if compact_every and (batch_id + 1) % compact_every == 0:
                state.compact(with_lists)
        finally:
            latest.unpersist()
    return process


def _refresh_lists(state: _State, batch_id: int, batch_users: DataFrame,
                   cap: int, k: int, n: int, seed: int) -> None:
    """Re-rank users whose scores may have changed in this epoch and write their lists."""
    ratings = _resolve_current(state.current(batch_id).drop("batch_id"))
    capped = cap_interactions(ratings, "user_id", cap, seed)
    deltas = state.deltas(batch_id)
    moments = (deltas.groupBy("item_a", "item_b").agg(*[F.sum(m).alias(m) for m in _MOMENTS])
               .where(F.col("n_common") > 0))
    neighbors = top_neighbors(cosine_from_moments(moments, "item_id"),
                              "item_a", "item_b", "item_id", "sim", k)
    touched = deltas.where(F.col("batch_id") == batch_id)
    changed_items = (touched.select(F.col("item_a").alias("item_id"))
                     .unionByName(touched.select(F.col("item_b").alias("item_id"))).distinct())
    affected = (capped.join(changed_items, "item_id", "left_semi").select("user_id")
                .unionByName(batch_users).distinct())
    tasks = scoring_tasks(capped, k)
    scores = item_cf_scores(capped.join(affected, "user_id", "left_semi"), neighbors, tasks=tasks)
    top = top_n_per_user(exclude_rated(scores, ratings, tasks), n)
    markers = affected.select("user_id", F.lit(None).cast("int").alias("rank"),
                              F.lit(None).cast("bigint").alias("item_id"),
                              F.lit(None).cast("double").alias("score"))
    top.unionByName(markers).write.mode("overwrite").parquet(
        f"{state.root}/lists/batch_id={batch_id}")


def start_incremental(spark: SparkSession, feed_path: str, root: str, checkpoint_dir: str,
                      with_lists: bool = False, max_files_per_trigger: int | None = None,
                      compact_every: int = COMPACT_EVERY, trigger: dict | None = None):
    valid = valid_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    process = epoch_processor(root, with_lists=with_lists, compact_every=compact_every)
    writer = valid.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, trigger).start()


def incremental_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity stream over a data folder's feed; return the cosine table."""
    root = scratch_path(spark, "item-cosine-stream")
    run_to_end(start_incremental(spark, table_path(data_dir, "rating_feed"),
                                 f"{root}/state", f"{root}/checkpoint"))
    return read_similarities(spark, f"{root}/state")


def stream_item_cf_top10_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommendation stream over a data folder's feed; return current lists."""
    root = scratch_path(spark, "item-cf-stream")
    run_to_end(start_incremental(spark, table_path(data_dir, "rating_feed"),
                                 f"{root}/state", f"{root}/checkpoint", with_lists=True))
    return read_lists(spark, f"{root}/state")
