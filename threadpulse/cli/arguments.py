"""CLI option definitions and the options each command accepts."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import datetime

from threadpulse.cli import commands
from threadpulse.cli.inputs import RULE_SCORERS

OPTIONS = {
    "name": {"help": "the query to run"},
    "table": {"choices": [*commands.LIVE_COMMENT_TABLES, *commands.LIVE_BUS_TABLES]},
    "--batch-size": {
        "type": int,
        "help": "most files, or Kafka messages, in one micro-batch",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "a time in UTC, such as 2024-03-08T18:30",
    },
    "--bus": {"help": "a shared folder, or kafka://HOST:PORT[,HOST:PORT]/TOPIC"},
    "--checkpoint": {"help": "a folder that remembers which crawled files were sent"},
    "--comments": {"help": "scored comments, as Parquet"},
    "--crawl": {"help": "crawled comments, as Parquet"},
    "--dashboards": {
        "help": "a folder in which to keep every topic's dashboard current"
    },
    "--data": {"help": "the folder of input tables"},
    "--echo": {
        "action": "store_true",
        "help": "show scored comments on the console too",
    },
    "--every": {"help": "keep running at this interval, such as '1 second'"},
    "--feed-length": {"type": int, "help": "comments in the feed (default: all)"},
    "--late-limit": {
        "help": "drop comments later than this, such as '2 days', to bound state"
    },
    "--lexicon": {
        "help": "a .parquet table, or word-tab-valence lines (default: built-in)"
    },
    "--messages": {"help": "recorded bus messages, as Parquet"},
    "--mirror": {
        "nargs": "+",
        "help": "a Spark connector and KEY=VALUE options to copy rows to",
    },
    "--modifiers": {
        "help": "degree words and negations, as Parquet (default: built-in ones)"
    },
    "--output": {"help": "the folder to write to"},
    "--pause": {
        "type": float,
        "help": "keep refreshing, with this many seconds in between",
    },
    "--scorer": {"choices": ["lexicon", *RULE_SCORERS], "default": "full"},
    "--start-from": {"choices": ["earliest", "latest"], "default": "earliest"},
    "--stop-words": {"help": "stop words, as Parquet (default: built-in English ones)"},
    "--store": {"help": "the folder of the keyed tables"},
    "--topic": {"help": "show only this topic"},
    "--topics": {"help": "a text file with one topic on each line"},
    "--words": {"help": "a word table, as Parquet"},
}

_SCORING_OPTIONS = "--lexicon --scorer --modifiers"
_STREAMING_OPTIONS = "--every --batch-size"

# Maps each command to its (required options, other arguments).
COMMANDS = {
    commands.publish: ("--crawl --topics --bus", "--checkpoint --every"),
    commands.consume: (
        "--bus --topics --store",
        f"{_SCORING_OPTIONS} --stop-words --start-from --echo --mirror --dashboards {_STREAMING_OPTIONS}",
    ),
    commands.dashboard: (
        "--output",
        "--store --comments --words --topic --feed-length --pause",
    ),
    commands.live: (
        "--output",
        f"table --bus --comments --topics {_SCORING_OPTIONS} --stop-words --late-limit {_STREAMING_OPTIONS}",
    ),
    commands.quarantine: ("--messages --output", ""),
    commands.load: ("--store --comments", ""),
    commands.merge: ("--store --messages --topics", _SCORING_OPTIONS),
    commands.rescore: ("--store", _SCORING_OPTIONS),
    commands.tokenize: ("--store", "--stop-words"),
    commands.recount: ("--store", "--stop-words"),
    commands.purge: ("--store --messages", "--stop-words"),
    commands.expire: ("--store --before", ""),
    commands.compact: ("--store", ""),
    commands.query: ("--data", "name --output"),
    commands.queries: ("", ""),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the selected command as ``run``."""
    parser = ArgumentParser(
        "threadpulse", description="Sentiment and words of forum comments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (required_args, other_args) in COMMANDS.items():
        help_text = commands.summary(command)
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command)
        for name in required_args.split():
            subparser.add_argument(name, required=True, **OPTIONS[name])
        for name in other_args.split():
            subparser.add_argument(name, **OPTIONS[name])
    return parser
