"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import time
from functools import partial

from pyspark.sql import functions as F

from threadpulse.cli.inputs import CommandInputs, UsageError
from threadpulse.jobs import producer, removal, upkeep
from threadpulse.jobs.dashboard import refresh
from threadpulse.jobs.live_dashboard import LiveDashboard
from threadpulse.jobs.quarantine import route_messages
from threadpulse.jobs.topic_dashboards import TopicDashboards
from threadpulse.plans.catalog import all_queries
from threadpulse.sources.bus import stream_folder
from threadpulse.sources.dataset import SCHEMAS
from threadpulse.streaming import aggregates, corrections, sequences
from threadpulse.streaming.consumer import Consumer
from threadpulse.streaming.runner import await_termination

# Maps each live table to its class and the constructor inputs after the session and output path.
LIVE_COMMENT_TABLES = {
    "headlines": (aggregates.TopicSummaries,),
    "seconds": (aggregates.SentimentPerSecond, "late_limit"),
    "sliding": (aggregates.SlidingSentiment, "late_limit"),
    "top-words": (aggregates.DailyTopWords, "stop_words", "late_limit"),
    "sessions": (sequences.AuthorSessions,),
}
LIVE_BUS_TABLES = {
    "users": (aggregates.UserEstimates,),
    "closed-minutes": (aggregates.FinalizedMinuteCounts,),
    "minute-tags": (corrections.MinuteTagCounts, "scorer"),
    "words": (corrections.CorrectedWordStats, "scorer", "stop_words"),
    "feed": (sequences.LiveFeed, "topics", "scorer"),
    "streaks": (sequences.NegativeStreaks, "scorer"),
}


def summary(function: object) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def publish(inputs: CommandInputs) -> None:
    """Send the crawled comments of the listed topics to the bus."""
    options = inputs.options
    topic_file = inputs.topic_file
    bus = inputs.bus
    if not (options.checkpoint or options.every):
        producer.publish(inputs.table("crawl", "crawled_comments"), topic_file, bus)
        return
    checkpoint = inputs.required("checkpoint")
    crawl_stream = stream_folder(
        inputs.spark, options.crawl, SCHEMAS["crawled_comments"]
    )
    await_termination(
        producer.start_publishing(
            crawl_stream, topic_file, bus, checkpoint, options.every
        )
    )


def consume(inputs: CommandInputs) -> None:
    """Score the listed topics' messages into the comments table and the word table."""
    options = inputs.options
    Consumer(
        inputs.bus,
        inputs.topic_file,
        inputs.store,
        inputs.scorer,
        inputs.stop_words,
        ("comments", "words", "console") if options.echo else ("comments", "words"),
        options.start_from,
        inputs.mirror,
        (
            TopicDashboards(inputs.store, options.dashboards).refresh
            if options.dashboards
            else None
        ),
    ).run(options.every)


def live(inputs: CommandInputs) -> None:
    """Keep one live table up to date, from the bus or from a folder of scored comments."""
    options = inputs.options
    table_cls, *input_names = (LIVE_COMMENT_TABLES | LIVE_BUS_TABLES)[options.table]
    table = table_cls(
        inputs.spark, options.output, *[getattr(inputs, name) for name in input_names]
    )
    if options.table in LIVE_BUS_TABLES:
        stream = inputs.bus.subscribe(table.checkpoint)
    else:
        input_dir = inputs.required("comments")
        schema = SCHEMAS["stored_comments"]
        stream = stream_folder(inputs.spark, input_dir, schema, options.batch_size)
    await_termination(table.start(stream, options.every))


def dashboard(inputs: CommandInputs) -> None:
    """Write the data of every panel, from a store or from a comments and a word table."""
    options = inputs.options
    topic = options.topic.strip().lower() if options.topic else None
    if options.store:
        write_dashboard = LiveDashboard(inputs.store, options.output, topic).refresh
    else:
        write_dashboard = partial(_build_dashboard_from_tables, inputs, topic)
    while True:
        print(write_dashboard(options.feed_length), flush=True)
        if options.pause is None:
            return
        time.sleep(options.pause)


def _build_dashboard_from_tables(
    inputs: CommandInputs, topic: str | None, feed_length: int | None
) -> str:
    tables = [
        inputs.table("comments", "stored_comments"),
        inputs.table("words", "word_partials"),
    ]
    if topic:
        tables = [table.filter(F.col("subreddit") == topic) for table in tables]
    output_dir = f"{inputs.options.output}/refresh={time.time_ns() // 1_000_000}"
    refresh(*tables, feed_length).write(output_dir)
    return output_dir


def quarantine(inputs: CommandInputs) -> None:
    """Sort recorded messages into accepted ones and unusable ones with their reason."""
    routed_messages = route_messages(
        inputs.table("messages", "bus_messages"), inputs.options.output
    )
    routed_messages.quarantined.groupBy("reason").count().show()


def load(inputs: CommandInputs) -> None:
    """Create the store if it is absent, and bulk-load scored comments into it."""
    upkeep.load_comments(
        inputs.store.create(), inputs.table("comments", "stored_comments")
    )


def merge(inputs: CommandInputs) -> None:
    """Merge a backlog of recorded messages into the comments table."""
    backlog = inputs.table("messages", "bus_messages")
    upkeep.merge_backlog(inputs.store, backlog, inputs.topics, inputs.scorer)


def rescore(inputs: CommandInputs) -> None:
    """Score all stored comments again."""
    upkeep.rescore(inputs.store, inputs.scorer)


def tokenize(inputs: CommandInputs) -> None:
    """Fill the token and bigram columns of the comments table."""
    upkeep.fill_token_columns(inputs.store, inputs.stop_words)


def recount(inputs: CommandInputs) -> None:
    """Rebuild the word table from the stored comments."""
    upkeep.rebuild_words(inputs.store, inputs.stop_words)


def purge(inputs: CommandInputs) -> None:
    """Drop deleted comments and their words, and print the old folders that still hold them."""
    messages = inputs.table("messages", "bus_messages")
    for path in removal.purge_deleted(inputs.store, messages, inputs.stop_words):
        print(path)


def expire(inputs: CommandInputs) -> None:
    """Replace old comments by hourly summaries, and print the folders no longer needed."""
    for path in removal.archive_expired_comments(inputs.store, inputs.options.before):
        print(path)


def compact(inputs: CommandInputs) -> None:
    """Merge the rows that were written more than once, and print the folders no longer needed."""
    for table in inputs.store.tables:
        table.compact()
        for path in table.unused_folders():
            print(path)


def query(inputs: CommandInputs) -> None:
    """Run a ready-made query on a folder of input tables, and show or save its result."""
    options = inputs.options
    available_queries = all_queries()
    if options.name not in available_queries:
        raise UsageError(
            f"there is no query {options.name}; the command 'queries' lists them"
        )
    result = available_queries[options.name](inputs.spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def queries(inputs: CommandInputs) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:28} {summary(function)}")
