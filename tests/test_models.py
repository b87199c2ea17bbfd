"""Validate trained models against exact solutions, held-out labels and synthetic ground truth."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests import tables
from tests.comparing import collect_sorted_rows, fetch_sql_rows
from threadpulse.functions.sentiment import TAGS
from threadpulse.models import classifier, segments
from threadpulse.models.word_neighbours import find_nearest_neighbours
from threadpulse.plans import learning
from threadpulse.plans import sql_parts as sql
from threadpulse.plans.topics import HOURLY_GRID_SQL

SUBJECTS = ("ball", "cook", "ship", "tune")


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic comments that each mix one subject's vocabulary with shared filler words."""
    rng = random.Random(6)

    def generate_body(subject):
        stems = [subject] * 6 + ["filler"] * 3
        return " ".join(
            f"{stem}{rng.randrange(12)}" for stem in rng.sample(stems, len(stems))
        )

    rows = [
        tables.make_comment(
            f"c{n}", body=generate_body(SUBJECTS[n % 4]), sentiment_score=n % 4 / 4
        )
        for n in range(1200)
    ]
    rows += [
        tables.make_comment(f"odd{n}", body=body)
        for n, body in enumerate([None, "", "42 rare"])
    ]
    return tables.write(tmp_path_factory.mktemp("planted"), {"stored_comments": rows})


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.05), ("sf0.1", 0.15)])
def test_classifier_beats_majority_baseline_on_held_out_labels(
    spark, samples, tmp_path, scale, margin
):
    data_dir = f"{samples}/{scale}"
    rows = learning.sentiment_classifier(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == fetch_sql_rows(
        "SELECT id, created, human_tag FROM stored_comments LEFT JOIN comment_labels USING (id)"
        " WHERE human_tag IS NULL OR created % 5 = 0 ORDER BY 1, 2",
        data_dir,
    )
    held_out = [row for row in rows if row.human_tag]
    accuracy = np.mean([row.human_tag == row.predicted_tag for row in held_out])
    baseline_accuracy = max(Counter(row.human_tag for row in held_out).values()) / len(
        held_out
    )
    assert accuracy >= baseline_accuracy + margin
    report = spark.read.parquet(str(tmp_path / "accuracy")).first()
    assert tuple(report) == pytest.approx((len(held_out), accuracy, baseline_accuracy))


@pytest.mark.parametrize("tags", [[], ["positive"], ["negative", "negative"]])
def test_classifier_predicts_constant_with_at_most_one_class(spark, tags):
    comments_df = tables.columns(spark, "body", [(None,), ("",), ("good",)])
    labels_df = tables.create_df(
        spark, "comment_labels", [{"human_tag": tag} for tag in tags]
    )
    model = classifier.train(labels_df.withColumnRenamed("id", "body"))
    expected_tag = tags[0] if tags else "neutral"
    assert (
        collect_sorted_rows(classifier.predict(model, comments_df), "predicted_tag")
        == [(expected_tag,)] * 3
    )


def test_predict_matches_model_without_calling_logistic_regression_transform(
    spark, monkeypatch
):
    rng = random.Random(2)
    bodies = [f"w{rng.randrange(40)} w{rng.randrange(40)}" for _ in range(150)]
    comments_df = tables.columns(spark, "body", [(body,) for body in bodies])
    training_rows = [(body, rng.choice(TAGS)) for body in bodies[:50]]
    model = classifier.train(
        tables.columns(spark, "body human_tag", training_rows).coalesce(1)
    )
    reference_df = model.transform(
        comments_df.withColumn("_tokens", F.array_append(F.split("body", " "), ""))
    )
    expected = [
        (body, TAGS[int(label)])
        for body, label in collect_sorted_rows(reference_df, "body", "prediction")
    ]
    assert {tag for _, tag in expected} == set(TAGS)
    monkeypatch.setattr(
        LogisticRegressionModel, "transform", lambda *_: pytest.fail("walked")
    )
    assert collect_sorted_rows(classifier.predict(model, comments_df)) == expected


def test_learned_valences_reach_near_optimal_ridge_loss(spark, odd_dir):
    examples = fetch_sql_rows(
        f"""WITH {sql.WORD_SETS}
        SELECT (human_tag = 'positive')::INTEGER - (human_tag = 'negative')::INTEGER, list(ngram)
        FROM comments JOIN comment_labels USING (id) LEFT JOIN members USING (id, created)
        WHERE human_tag IS NOT NULL GROUP BY id, created, human_tag""",
        odd_dir,
    )
    counts = Counter(word for _, words in examples for word in words if word)
    vocabulary = sorted(word for word in counts if counts[word] >= 5)
    valence_rows = collect_sorted_rows(learning.learned_word_valence(spark, odd_dir))
    assert [row[:2] for row in valence_rows] == [
        (word, counts[word]) for word in vocabulary
    ]
    x = np.array(
        [[word in words for word in vocabulary] for _, words in examples], dtype=float
    )
    y = np.array([target for target, _ in examples])

    def ridge_loss(weights):
        return np.sum((y - x @ weights) ** 2) + 10 * weights @ weights

    optimal_weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(vocabulary)), x.T @ y)
    assert ridge_loss(np.array([row[2] for row in valence_rows])) <= 1.01 * ridge_loss(
        optimal_weights
    )


def test_segments_have_low_inertia_and_centroids_are_written(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "segments")
    authors_df = learning.author_segments(spark, odd_dir, output_path)
    assert collect_sorted_rows(authors_df.drop("segment")) == fetch_sql_rows(
        f"""WITH {sql.COMMENTS} SELECT author, n, n_positive / n, n_negative / n
        FROM (SELECT author, count(*) AS n, {sql.TAG_COUNTS} FROM comments GROUP BY 1)
        WHERE author IS NOT NULL AND n >= 5 ORDER BY 1""",
        odd_dir,
    )
    rows = np.array(collect_sorted_rows(authors_df, "segment", *segments.SHARE_COLUMNS))
    labels = rows[:, 0].astype(int)
    points = rows[:, 1:]
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2
    output_rows = np.array(collect_sorted_rows(spark.read.parquet(output_path)))
    assert output_rows[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(labels), centroids])
    )


def test_one_segment_per_distinct_point_when_fewer_than_k(spark):
    rows = [("a", 1.0), ("b", 1.0), ("c", None), (None, -1.0)] * 5 + [("rare", -1.0)]
    authors_df = segments.segment_authors(
        tables.columns(spark, "author sentiment_score", rows)
    )
    assert collect_sorted_rows(authors_df, "author", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_forecast_matches_least_squares_fit(spark, odd_dir, tmp_path):
    counts = {
        (topic, hour): n
        for topic, hour, n, _ in fetch_sql_rows(HOURLY_GRID_SQL, odd_dir)
    }
    keys = sorted(key for key in counts if (key[0], key[1] - 24) in counts)
    x = np.array(
        [
            [1, *[counts[topic, hour - lag] for lag in (1, 2, 24)]]
            for topic, hour in keys
        ]
    )
    y = np.array([counts[key] for key in keys])
    days = np.array([hour // 24 for _, hour in keys])
    test_mask = days == days.max()
    coefficients = np.linalg.lstsq(x[~test_mask], y[~test_mask], rcond=None)[0]
    forecast_rows = collect_sorted_rows(
        learning.volume_forecast(spark, odd_dir, str(tmp_path / "report"))
    )
    assert [row[2] for row in forecast_rows] == list(y[test_mask])
    assert [row[3] for row in forecast_rows] == pytest.approx(
        x[test_mask] @ coefficients
    )
    assert spark.read.parquet(str(tmp_path / "report")).first()[:4] == pytest.approx(
        coefficients
    )


def test_themes_recover_synthetic_subjects(spark, planted_dir):
    unassigned, *themes = sorted(
        learning.discussion_themes(spark, planted_dir).collect()
    )
    assert unassigned[:3] == (-1, [], 3)
    comment_counts = Counter()
    for theme in themes:
        (subject,) = {word[:4] for word in theme.top_words} - {"fill"}
        assert theme.mean_sentiment == pytest.approx(
            SUBJECTS.index(subject) / 4, abs=0.02
        )
        comment_counts[subject] += theme.n_comments
    assert comment_counts == pytest.approx(dict.fromkeys(SUBJECTS, 300), abs=6)
    assert unassigned.share + sum(theme.share for theme in themes) == pytest.approx(1)


def test_nearest_neighbours_share_a_subject(spark, planted_dir):
    pairs = collect_sorted_rows(
        learning.similar_words(spark, planted_dir), "ngram", "neighbour"
    )
    same_subject = [
        word[:4] == neighbour[:4] for word, neighbour in pairs if word[:4] in SUBJECTS
    ]
    assert len(same_subject) == 4 * 12 * 10
    assert np.mean(same_subject) >= 0.95


@pytest.mark.parametrize("n_words", [600, 9600])
def test_neighbour_search_maintains_recall_as_vocabulary_grows(spark, n_words):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=(20, 16))[np.minimum(np.arange(n_words) % 30, 19)]
    vectors = (centroids + rng.normal(size=(n_words, 16))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(index), vector.tolist()) for index, vector in enumerate(vectors)]
    result_df = find_nearest_neighbours(
        tables.columns(spark, "ngram vector", rows), 5, n_words // 30
    )
    approx_neighbours = defaultdict(set)
    for word, neighbour in collect_sorted_rows(result_df, "ngram", "neighbour"):
        approx_neighbours[int(word)].add(int(neighbour))
    exact_neighbours = [
        set(np.argpartition(-vectors @ vector, 6)[:6]) for vector in vectors
    ]
    assert (
        np.mean(
            [
                len(approx_neighbours[n] & exact_neighbours[n]) / 5
                for n in range(n_words)
            ]
        )
        >= 0.95
    )
