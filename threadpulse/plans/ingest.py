"""Queries that run the consumer over recorded bus messages and report what it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.functions.counts import n_comments
from threadpulse.functions.sentiment import mean_sentiment
from threadpulse.jobs import producer, upkeep
from threadpulse.jobs.topic_dashboards import TopicDashboards
from threadpulse.operators.messages import COMMENT_KEY, FIELDS
from threadpulse.operators.panels import compute_topic_kpis
from threadpulse.operators.scoring import Scorer
from threadpulse.operators.words import filter_repeated_words, vocabulary_sizes
from threadpulse.plans import sql_parts as sql
from threadpulse.session import new_scratch_path
from threadpulse.sources.bus import Bus, FolderBus
from threadpulse.sources.dataset import Dataset
from threadpulse.sources.store import Store
from threadpulse.streaming import replay
from threadpulse.streaming.consumer import Consumer


def _consume_bus(
    dataset: Dataset,
    bus: Bus,
    output: str | None,
    *sinks: str,
    scorer: Scorer | None = None,
) -> Store:
    store = Store(dataset.spark, output or new_scratch_path(dataset.spark, "store"))
    scorer = scorer or dataset.scorer
    return Consumer(
        bus, dataset.topic_file, store, scorer, dataset.stop_words, sinks
    ).run()


def _read_scored_comments(store: Store) -> DataFrame:
    return store.comments.read().select(
        *FIELDS, "event_time", "sentiment_score", "sentiment_tag"
    )


def ingest_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and score subscribed topics' comments from the bus, keeping each latest version."""
    dataset = Dataset(spark, data_dir)
    return _read_scored_comments(
        _consume_bus(dataset, replay.as_bus(dataset), output, "comments")
    )


INGEST_COMMENTS_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.latest("kept")}, {sql.scored("latest")}
SELECT id, author, body, score, created, subreddit, flair, {sql.timestamp()} AS event_time,
       sentiment_score, {sql.sentiment_tag()} AS sentiment_tag
FROM scored
"""


def ingest_with_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest comments from the bus, scoring with the full rule set instead of valence sums."""
    dataset = Dataset(spark, data_dir)
    store = _consume_bus(
        dataset,
        replay.as_bus(dataset),
        output,
        "comments",
        scorer=dataset.phrase_scorer,
    )
    return _read_scored_comments(store)


def consume_out_of_the_box(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the consumer with only messages and topics, using the built-in English word lists."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output or new_scratch_path(spark, "store"))
    comments = (
        Consumer(replay.as_bus(dataset), dataset.topic_file, store)
        .run()
        .comments.read()
    )
    return comments.select(
        *COMMENT_KEY, "subreddit", "body", "sentiment_score", "sentiment_tag"
    )


def ingest_word_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate word frequency and mean sentiment per topic from the bus."""
    dataset = Dataset(spark, data_dir)
    return filter_repeated_words(
        _consume_bus(dataset, replay.as_bus(dataset), output, "words").words.read()
    )


INGEST_WORD_TABLE_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.scored("kept")}, {sql.words("scored")}
SELECT subreddit, ngram, count(*) AS frequency, avg(sentiment_score) AS mean_sentiment
FROM words GROUP BY 1, 2 HAVING frequency > 1
"""


def run_consumer(
    spark: SparkSession, data_dir: str, output: str | None = None, echo: bool = False
) -> DataFrame:
    """Populate the comments and words tables in one run, and summarize both per topic.

    With ``echo``, scored comments are also written to the console.
    """
    dataset = Dataset(spark, data_dir)
    sinks = ("comments", "words", "console") if echo else ("comments", "words")
    store = _consume_bus(dataset, replay.as_bus(dataset), output, *sinks)
    comment_stats = (
        store.comments.read().groupBy("subreddit").agg(n_comments(), mean_sentiment())
    )
    word_stats = vocabulary_sizes(store.words.read())
    return comment_stats.join(word_stats, "subreddit", "left").fillna(
        0, ["n_words", "n_occurrences"]
    )


RUN_CONSUMER_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.scored("kept")}, {sql.latest("scored")}, {sql.words("scored")},
repeated AS (SELECT subreddit, ngram, count(*) AS n FROM words GROUP BY 1, 2 HAVING n > 1)
SELECT subreddit, count(*) AS n_comments, avg(sentiment_score) AS mean_sentiment,
       (SELECT count(*) FROM repeated r WHERE r.subreddit = l.subreddit) AS n_words,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM repeated r WHERE r.subreddit = l.subreddit)
           AS n_occurrences
FROM latest l GROUP BY subreddit
"""


def audit_word_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the consumer, and report how much redeliveries inflated each topic's word counts."""
    dataset = Dataset(spark, data_dir)
    store = _consume_bus(dataset, replay.as_bus(dataset), output, "comments", "words")
    return upkeep.audit_words(store, dataset.stop_words)


AUDIT_WORD_TABLE_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, marked AS (
    SELECT *, msg_offset = max(msg_offset) OVER (PARTITION BY id, created) AS wins FROM kept
), {sql.words("marked")}
SELECT subreddit, count(*) AS n_counted, count(*) FILTER (wins) AS n_true,
       count(DISTINCT ngram) FILTER (NOT wins) AS n_words_off, 1 - n_true / n_counted AS inflation
FROM words GROUP BY 1
"""


def crawl_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run end to end: publish the crawled comments, consume them, and return per-topic KPIs."""
    dataset = Dataset(spark, data_dir)
    bus = FolderBus(spark, new_scratch_path(spark, "bus"))
    producer.publish(dataset.table("crawled_comments"), dataset.topic_file, bus)
    store = _consume_bus(dataset, bus, output, "comments", "words")
    return compute_topic_kpis(
        store.comments.read(), filter_repeated_words(store.words.read())
    )


CRAWL_TO_DASHBOARD_SQL = f"""
WITH {sql.FETCHES}, {sql.TOPICS}, sent AS (
    SELECT * FROM fetches SEMI JOIN topics USING (subreddit) WHERE created IS NOT NULL
), {sql.latest("sent", "fetch_id")}, {sql.scored("latest")}, {sql.words("sent")}, leaders AS (
    SELECT subreddit, first(ngram ORDER BY n DESC, ngram) AS top_word
    FROM (SELECT subreddit, ngram, count(*) AS n FROM words GROUP BY 1, 2) WHERE n > 1 GROUP BY 1
)
SELECT subreddit, count(*) AS n_comments, {sql.N_USERS} AS n_users,
       avg(sentiment_score) AS mean_sentiment, top_word
FROM scored LEFT JOIN leaders USING (subreddit) GROUP BY subreddit, top_word
"""


def live_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the bus, refresh topic dashboards after each micro-batch, and return the final panels.

    The full time series, the feed and the top words are also written under ``output``/dashboards.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "live")
    store = Store(spark, f"{output}/store")
    dashboards = TopicDashboards(store, f"{output}/dashboards")
    consumer_args = (
        replay.as_bus(dataset),
        dataset.topic_file,
        store,
        dataset.scorer,
        dataset.stop_words,
    )
    Consumer(*consumer_args, after_batch=dashboards.refresh).run()
    # Refresh explicitly, because an empty bus produces no micro-batch to trigger the callback.
    dashboards.refresh()
    return dashboards.panels()


LIVE_DASHBOARD_SQL = f"""
WITH {sql.SUBSCRIBED_MESSAGES}, {sql.latest("kept")}, {sql.scored("latest")}, {sql.ALL_TAGS}, shown AS (
    SELECT subreddit, author, created, {sql.sentiment_tag()} AS tag,
           (sentiment_score * 10000)::BIGINT AS points,
           max(created) OVER (PARTITION BY subreddit) AS newest
    FROM scored
), totals AS (
    SELECT subreddit, 'kpi' AS panel, NULL::BIGINT AS start, NULL::VARCHAR AS tag, count(*) AS n,
           sum(points) AS points, {sql.N_USERS} AS n_users
    FROM shown GROUP BY subreddit
    UNION ALL
    SELECT subreddit, 'tags', NULL, tag, count(points), sum(points), NULL
    FROM (SELECT DISTINCT subreddit, all_tags.tag FROM shown, all_tags)
    LEFT JOIN shown USING (subreddit, tag) GROUP BY subreddit, tag
    UNION ALL
    SELECT subreddit, 'seconds', created, NULL, count(*), sum(points), NULL
    FROM shown WHERE newest - created <= 31 GROUP BY subreddit, created
    UNION ALL
    SELECT subreddit, 'minutes', created // 60 * 60, tag, count(*), sum(points), NULL
    FROM shown WHERE newest // 60 - created // 60 <= 30 GROUP BY 1, 3, 4
), means AS (SELECT *, points / (10000 * n) AS mean FROM totals)
SELECT subreddit, panel, {sql.timestamp("start")} AS bucket_start,
       coalesce(tag, {sql.sentiment_tag("mean")}) AS sentiment_tag, n AS n_comments, mean AS mean_sentiment,
       n_users, if(panel = 'kpi', round_even(points / (100 * n), 0) / 100, NULL) AS shown_score
FROM means
"""
