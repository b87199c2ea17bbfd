"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements.

Constants are common table expressions (CTEs) or scalar expressions. They favour readability over
speed and share no logic with the Spark code, so they serve as an independent reference.
"""

from __future__ import annotations

import string

WHITESPACE = r"[\s\x0B]"
_NON_WHITESPACE = r"[^\s\x0B]"
_URL_PATTERN = (
    rf"www\.{_NON_WHITESPACE}+|https?://{_NON_WHITESPACE}+|{_NON_WHITESPACE}+\.com"
)
_SYMBOL_PATTERN = r"[^\s\x0Ba-zA-Z0-9]"

# DuckDB regexes have no backreferences, so list each character that can remain after cleaning.
_REPEATED_CHAR_PATTERN = "|".join(
    f"{character}{{3,}}"
    for character in (*string.ascii_letters, *string.digits, " ", r"\t", r"\x0B", r"\f")
)


def clean_text(text_expr: str = "body") -> str:
    """Build an expression that removes URLs, symbols and runs of 3+ identical characters."""
    for pattern in (_URL_PATTERN, _SYMBOL_PATTERN, _REPEATED_CHAR_PATTERN):
        text_expr = f"trim(regexp_replace({text_expr}, '{pattern}', '', 'g'), ' ')"
    return text_expr


def sentiment_tag(score_expr: str = "sentiment_score") -> str:
    """Build an expression that classifies a score as positive, negative or neutral."""
    return (
        f"CASE WHEN {score_expr} >= 0.05 THEN 'positive' WHEN {score_expr} <= -0.05 THEN 'negative'"
        " ELSE 'neutral' END"
    )


def timestamp(seconds_expr: str = "created") -> str:
    """Build an expression that converts epoch seconds to a timestamp."""
    return f"make_timestamp(({seconds_expr})::BIGINT * 1000000)"


EVENT_DATE = f"{timestamp()}::DATE"
MINUTE_START = timestamp("created // 60 * 60")
N_USERS = "count(DISTINCT [author])"
TAG_COUNTS = ", ".join(
    f"count(*) FILTER ({sentiment_tag()} = '{tag}') AS n_{tag}"
    for tag in ("positive", "neutral", "negative")
)

ALL_TAGS = "all_tags(tag) AS (VALUES ('positive'), ('neutral'), ('negative'))"

COMMENTS = """comments AS (
    SELECT * REPLACE (sentiment_score::DOUBLE AS sentiment_score) FROM stored_comments
)"""

TOPICS = f"""topics AS (
    SELECT lower(regexp_replace(line_text, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')) AS subreddit,
           count(*) AS n_lines, min(line_no) AS first_line
    FROM topic_lines GROUP BY 1 HAVING subreddit <> ''
)"""

FETCHES = """fetches AS (
    SELECT DISTINCT fetch_id, id, author.name AS author, body, score,
           floor(created)::BIGINT AS created, lower(subreddit.display_name) AS subreddit,
           submission.link_flair_text AS flair
    FROM crawled_comments
)"""

MERGED_PARTIALS = """merged AS (
    SELECT ngram, sum(frequency)::BIGINT AS frequency,
           sum(frequency * mean_sentiment::DOUBLE) / sum(frequency) AS mean_sentiment,
           count(*) AS n_partials
    FROM word_partials WHERE frequency IS NOT NULL AND mean_sentiment IS NOT NULL GROUP BY ngram
)"""

_LAST_VALUES = ", ".join(
    f"arg_max(entry.value, entry.id) FILTER (entry.key = '{name}') AS {name}"
    for name in ("id", "author", "body", "score", "created", "subreddit", "flair")
)

# DuckDB decodes invalid bytes as "?" rather than U+FFFD, so escape literal question marks first.
_PAYLOAD_TEXT = (
    r"replace(decode(replace(payload::VARCHAR, '?', '\x5Cu003f')::BLOB, 'replace'),"
    " '?', chr(65533))"
)

DECODED_MESSAGES = rf"""objects AS (
    SELECT msg_offset, msg_time, payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]') THEN text END AS object
    FROM (SELECT *, {_PAYLOAD_TEXT} AS text FROM bus_messages)
), fields AS (
    SELECT msg_offset, {_LAST_VALUES}
    FROM objects, json_each(object) AS entry GROUP BY msg_offset
), decoded AS (
    SELECT msg_offset, msg_time, payload, object,
           id ->> '$' AS id, author ->> '$' AS author, body ->> '$' AS body,
           try_cast(regexp_extract(score::VARCHAR, '^-?\d+$') AS INTEGER) AS score,
           try_cast(regexp_extract(created::VARCHAR, '^-?\d+$') AS BIGINT) AS created,
           subreddit ->> '$' AS subreddit, flair ->> '$' AS flair
    FROM objects LEFT JOIN fields USING (msg_offset)
)"""

VALID_MESSAGES = f"""{DECODED_MESSAGES}, usable AS (
    SELECT * EXCLUDE (payload, object) FROM decoded
    WHERE id IS NOT NULL AND subreddit IS NOT NULL AND created BETWEEN 0 AND 253402300799
)"""

SUBSCRIBED_MESSAGES = f"{VALID_MESSAGES}, {TOPICS}, kept AS (SELECT * FROM usable SEMI JOIN topics USING (subreddit))"


def latest(source: str, order_by: str = "msg_offset", key: str = "id, created") -> str:
    """Build the ``latest`` CTE, which deduplicates ``source`` to the latest row per ``key``."""
    return f"""latest AS (
    SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC) = 1
)"""


def scored(source: str, output_col: str = "sentiment_score") -> str:
    """Build the ``scored`` CTE, which adds ``n_hits`` and the lexicon score to ``source``."""
    return f"""hits AS (
    SELECT body, count(*) AS n, sum(valence_t) / 10 AS x
    FROM (SELECT body, unnest(regexp_split_to_array(lower(body), '{WHITESPACE}')) AS word
          FROM (SELECT DISTINCT body FROM {source}))
    JOIN lexicon USING (word) GROUP BY body
), scored AS (
    SELECT {source}.*, coalesce(n, 0) AS n_hits,
           coalesce(round(x / sqrt(x * x + 15), 4), 0) AS {output_col}
    FROM {source} LEFT JOIN hits USING (body)
)"""


def words(source: str = "comments") -> str:
    """Build the ``tokens`` and ``words`` CTEs, with one row per ``ngram`` and ``position``."""
    return f"""tokens AS (
    SELECT * FROM (
        SELECT * EXCLUDE (pieces), unnest(pieces) AS ngram,
               generate_subscripts(pieces, 1) AS position
        FROM (SELECT * EXCLUDE (body),
                     regexp_split_to_array(lower({clean_text()}), '{WHITESPACE}') AS pieces
              FROM {source}))
    WHERE ngram <> '' AND ngram NOT IN (SELECT word FROM stop_words)
), words AS (
    SELECT * FROM tokens WHERE NOT regexp_full_match(ngram, '[0-9]+')
)"""


def pairs(source: str) -> str:
    """Build the ``pairs`` CTE of adjacent ``tokens`` or ``words`` within each stored comment."""
    return f"""pairs AS (
    SELECT *, lead(ngram) OVER (PARTITION BY id, created ORDER BY position) AS follower
    FROM {source} QUALIFY follower IS NOT NULL
)"""


COMMENT_WORDS = f"{COMMENTS}, {words()}"

WORD_SETS = f"""{COMMENT_WORDS}, members AS (
    SELECT DISTINCT id, created, sentiment_score, ngram FROM words
)"""
