"""Run a streaming job over a landed rating feed from the command line.

    python -m tastemap.streaming <job> FEED OUTPUT CHECKPOINT [--every "1 minute"]

Jobs: ``ingest`` (typed ratings and quarantine), ``current`` (current rating
per user and item), ``splits``, ``rejects`` and ``stats`` (running counts),
``similarity`` (item cosine) and ``recommend`` (item cosine plus each user's
ten best unrated items). Without ``--every`` the job processes what has
landed and stops; with it, the job keeps running on that trigger interval.
Restarting with the same CHECKPOINT resumes where the job stopped.
"""

from __future__ import annotations

import argparse

from tastemap.session import build_session
from tastemap.streaming import counts, current, ingest, similarity

STARTERS = {
    "ingest": lambda s, f, o, c, t: ingest.start_ingest(s, f, o, c, trigger=t),
    "current": lambda s, f, o, c, t: current.start_current_ratings(s, f, o, c, trigger=t),
    "splits": lambda s, f, o, c, t: counts.start_split_counts(s, f, o, c, trigger=t),
    "rejects": lambda s, f, o, c, t: counts.start_reject_counts(s, f, o, c, trigger=t),
    "stats": lambda s, f, o, c, t: counts.start_rating_stats(s, f, o, c, trigger=t),
    "similarity": lambda s, f, o, c, t: similarity.start_incremental(s, f, o, c, trigger=t),
    "recommend": lambda s, f, o, c, t: similarity.start_incremental(s, f, o, c, with_lists=True,
                                                                   trigger=t),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tastemap.streaming",
                                     description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(STARTERS))
    parser.add_argument("feed", help="folder (or file) where feed Parquet files land")
    parser.add_argument("output", help="folder for the job's tables")
    parser.add_argument("checkpoint", help="checkpoint folder on shared storage")
    parser.add_argument("--every", default=None, help='trigger interval, e.g. "1 minute"')
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    trigger = {"processingTime": args.every} if args.every else None
    started = STARTERS[args.job](spark, args.feed, args.output, args.checkpoint, trigger)
    for query in started if isinstance(started, list) else [started]:
        query.awaitTermination()


if __name__ == "__main__":
    main()
