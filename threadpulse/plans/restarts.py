"""Consumer restart simulations on recorded messages, to run before restarting in production.

Messages sent before ``stop_at`` are already on the bus when the consumer first starts. After it
stops, the remaining messages are published and a new consumer resumes from the same checkpoint.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.counts import n_comments
from threadpulse.functions.sentiment import mean_sentiment
from threadpulse.operators.words import filter_repeated_words
from threadpulse.plans import sql_parts as sql
from threadpulse.session import new_scratch_path
from threadpulse.sources import topics
from threadpulse.sources.bus import FolderBus, StartFrom
from threadpulse.sources.dataset import Dataset
from threadpulse.sources.store import Store
from threadpulse.streaming.consumer import Consumer

STOP_AT = datetime(2024, 3, 19, 12, tzinfo=UTC)

_BEFORE_STOP = f"epoch(msg_time) < {STOP_AT.timestamp():.0f}"


class _RestartScenario:
    """A bus populated in two phases, and the store shared by successive consumer runs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None, stop_at: datetime
    ):
        self.data = Dataset(spark, data_dir)
        self.bus = FolderBus(spark, new_scratch_path(spark, "bus"))
        self.store = Store(spark, output or new_scratch_path(spark, "store"))
        self.run_no = F.when(F.col("msg_time") < F.lit(stop_at), 1).otherwise(2)

    def run(
        self,
        run_no: int,
        *outputs: str,
        topic_file: str | None = None,
        start_from: StartFrom = "earliest",
    ) -> Store:
        """Publish the messages for ``run_no``, then run a consumer to completion."""
        dataset = self.data
        self.bus.publish(dataset.messages.filter(self.run_no == run_no))
        return Consumer(
            self.bus,
            topic_file or dataset.topic_file,
            self.store,
            dataset.scorer,
            dataset.stop_words,
            outputs,
            start_from,
        ).run()


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Count messages processed per run and topic, and how many are current in the final table."""
    scenario = _RestartScenario(spark, data_dir, output, stop_at)
    counts_at_stop = (
        scenario.run(1, "comments", "traffic")
        .traffic.read()
        .toDF("subreddit", "at_stop")
    )
    store = scenario.run(2, "comments", "traffic")
    counts_by_run = F.create_map(
        F.lit(1), "at_stop", F.lit(2), F.col("n_messages") - F.col("at_stop")
    )
    processed_counts = (
        store.traffic.read()
        .join(counts_at_stop, "subreddit", "left")
        .fillna(0)
        .select("subreddit", F.explode(counts_by_run).alias("run_no", "n_messages"))
        .filter(F.col("n_messages") > 0)
    )
    current_stats = (
        store.comments.read()
        .groupBy(scenario.run_no.alias("run_no"), "subreddit")
        .agg(F.count("*").alias("n_current"), mean_sentiment())
    )
    return processed_counts.join(current_stats, ["run_no", "subreddit"], "left").fillna(
        {"n_current": 0}
    )


INGEST_RESTART_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.scored("kept")}, marked AS (
    SELECT *, msg_offset = max(msg_offset) OVER (PARTITION BY id, created) AS wins FROM scored
)
SELECT if({_BEFORE_STOP}, 1, 2) AS run_no, subreddit, count(*) AS n_messages,
       count(*) FILTER (wins) AS n_current, avg(sentiment_score) FILTER (wins) AS mean_sentiment
FROM marked GROUP BY 1, 2
"""


def word_table_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Return the word table after a restart, alongside the pre-restart frequencies."""
    scenario = _RestartScenario(spark, data_dir, output, stop_at)
    join_keys = ["subreddit", "ngram"]
    counts_at_stop = scenario.run(1, "words").words.read()
    counts_at_stop = counts_at_stop.select(
        *join_keys, F.col("frequency").alias("frequency_at_stop")
    )
    return (
        filter_repeated_words(scenario.run(2, "words").words.read())
        .join(counts_at_stop, join_keys, "left")
        .fillna({"frequency_at_stop": 0})
        .select(*join_keys, "frequency_at_stop", "frequency", "mean_sentiment")
    )


WORD_TABLE_RESTART_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.scored("kept")}, {sql.words("scored")}
SELECT subreddit, ngram, count(*) FILTER ({_BEFORE_STOP}) AS frequency_at_stop,
       count(*) AS frequency, avg(sentiment_score) AS mean_sentiment
FROM words GROUP BY 1, 2 HAVING frequency > 1
"""


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Return the comments stored when starting from the latest offset, which skips the backlog."""
    scenario = _RestartScenario(spark, data_dir, output, stop_at)
    scenario.run(1, "comments", start_from="latest")
    stored_comments = scenario.run(2, "comments", start_from="latest").comments.read()
    return stored_comments.select(
        "id", "created", "subreddit", "msg_offset", "sentiment_score"
    )


INGEST_FROM_LATEST_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, fresh AS (SELECT * FROM kept WHERE NOT {_BEFORE_STOP}),
{sql.latest("fresh")}, {sql.scored("latest")}
SELECT id, created, subreddit, msg_offset, sentiment_score FROM scored
"""


def add_topics_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: datetime = STOP_AT,
) -> DataFrame:
    """Subscribe to the first topic only, restart with all, and report each topic's first offset."""
    scenario = _RestartScenario(spark, data_dir, output, stop_at)
    lines = scenario.data.table("topic_lines")
    first_line = (
        lines.filter(topics.normalize_topic_name("line_text") != "")
        .orderBy("line_no")
        .limit(1)
    )
    topic_file = new_scratch_path(spark, "topics")
    for run_no, new_lines in enumerate((first_line, lines), start=1):
        topics.append_lines(new_lines, topic_file)
        scenario.run(run_no, "comments", topic_file=topic_file)
    return (
        scenario.store.comments.read()
        .groupBy("subreddit")
        .agg(n_comments(), F.min("msg_offset").alias("first_offset"), mean_sentiment())
    )


ADD_TOPICS_RESTART_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, followed AS (
    SELECT * FROM kept
    WHERE NOT {_BEFORE_STOP} OR subreddit = (SELECT arg_min(subreddit, first_line) FROM topics)
), {sql.latest("followed")}, {sql.scored("latest")}
SELECT subreddit, count(*) AS n_comments, min(msg_offset) AS first_offset,
       avg(sentiment_score) AS mean_sentiment
FROM scored GROUP BY 1
"""
