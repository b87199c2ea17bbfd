"""Tests for per-topic dashboards and the consumer with built-in word lists."""

from collections import defaultdict

from tests import tables
from tests.tables import NOON_EPOCH_SECONDS, make_comment
from threadpulse.plans.ingest import consume_out_of_the_box
from threadpulse.sources.store import Store

MIDNIGHT_EPOCH_SECONDS = NOON_EPOCH_SECONDS + 43_200


def test_default_word_lists_score_plain_and_negated_words(spark, samples, tmp_path):
    polarities = dict.fromkeys(["good", "nice", "love", "great"], 1)
    polarities |= dict.fromkeys(["bad", "wrong", "hate", "sad"], -1)
    scored_df = consume_out_of_the_box(spark, f"{samples}/sf0.1", str(tmp_path))
    matches_by_group = defaultdict(list)
    for body, score in scored_df.select("body", "sentiment_score").distinct().collect():
        tokens = ["", *(body or "").lower().split()]
        assert -1 <= score <= 1 and (score == 0 or len(tokens) > 1)
        positions = [i for i, token in enumerate(tokens) if token in polarities]
        if len(positions) == 1 and len(tokens) <= 16:
            polarity = polarities[tokens[positions[0]]]
            is_negated = tokens[positions[0] - 1] in ("not", "never")
            expected = -polarity if is_negated else polarity
            matches_by_group["negated" if is_negated else polarity].append(
                score * expected >= 0.05
            )
    assert len(matches_by_group) == 3
    assert all(
        sum(matches) > 0.8 * len(matches) for matches in matches_by_group.values()
    )
    assert not Store(spark, str(tmp_path)).words.read().isEmpty()
