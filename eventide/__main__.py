"""Standalone jobs: ``python -m eventide <job> [options]`` (or through spark-submit).

Connection settings, credentials, paths and window parameters all come from the command
line; the shared checkpoint folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventide")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("hot-items-file", help="behaviour log file -> top-N report per window")
    p.add_argument("--input", required=True)
    p.add_argument("--reports", help="output folder (console when omitted)")
    p.add_argument("--window", default="1 hour")
    p.add_argument("--slide", default="5 minutes")
    p.add_argument("--n", type=int, default=3)

    p = jobs.add_parser("publish-lines", help="send every line of a file as a topic message")
    p.add_argument("--input", required=True)
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)

    p = jobs.add_parser("relay", help="forward one topic's values to another topic")
    p.add_argument("--brokers", required=True)
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)

    p = jobs.add_parser("hot-item-to-index", help="topic -> top item per window -> search index")
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--hosts", required=True, help="comma-separated search hosts")
    p.add_argument("--index", default="userbehavior")
    p.add_argument("--work", required=True, help="folder for rows, checkpoint and state")

    p = jobs.add_parser("sensor-upsert", help="reading stream -> latest temperature table")
    p.add_argument("--readings", required=True, help="folder receiving reading files")
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="temperatures")
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--dialect", default="standard", choices=["standard", "mysql"])
    p.add_argument("--checkpoint", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from eventide.session import build_session

    spark = build_session(app_name=f"eventide-{args.job}")
    if args.job == "hot-items-file":
        from eventide.plans.hot_items import hot_items_file_job

        hot_items_file_job(spark, args.input, args.reports, args.window, args.slide, args.n)
    elif args.job == "publish-lines":
        from eventide.sinks.topics import publish_lines

        publish_lines(spark, args.input, args.brokers, args.topic)
    elif args.job == "relay":
        from eventide.sinks.topics import read_topic, relay

        relay(read_topic(spark, args.brokers, args.source), args.source, args.target,
              args.brokers, args.checkpoint).awaitTermination()
    elif args.job == "hot-item-to-index":
        from eventide.sinks.search import http_bulk_sender, write_documents
        from eventide.sinks.topics import read_topic
        from eventide.streaming.jobs import hot_item_topic_to_index

        hosts = args.hosts.split(",")
        lines = read_topic(spark, args.brokers, args.topic, with_arrival=True)
        query = hot_item_topic_to_index(
            lines, f"{args.work}/rows", f"{args.work}/checkpoint", f"{args.work}/state",
            lambda docs, _epoch: write_documents(docs, lambda: http_bulk_sender(hosts)),
            args.index)
        query.awaitTermination()
    elif args.job == "sensor-upsert":
        from eventide.sinks.jdbc import upsert_latest_stream
        from eventide.sources.tables import stream_table

        props = {k: v for k, v in (("user", args.user), ("password", args.password)) if v}
        upsert_latest_stream(stream_table(spark, args.readings, "sensor_readings"), args.url,
                             args.table, args.checkpoint, props, args.dialect).awaitTermination()


if __name__ == "__main__":
    main()
