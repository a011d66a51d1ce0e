import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hearthline.llm import quality
from hearthline.llm.quality import (
    compute_text_signals,
    score_quality,
    train_quality_model,
)
from hearthline.llm.queries import quality_scores
from hearthline.llm.weak_labels import fit_label_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    count_rows_by,
    write_corpus,
)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    accuracy_on_bad = np.array([0.95, 0.7, 0.85, 0.6, 0.55])
    is_good = rng.random(30_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.85
    )
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.astype(np.int32).tolist(), "good": is_good})
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    correct_count = votes_df.where(
        (model.posterior(col("votes")) > 0.5) == col("good")
    ).count()
    assert correct_count > ((votes.sum(axis=1) >= 0) == is_good).sum() + 0.03 * len(
        is_good
    )


def test_computes_signals_for_short_text(spark):
    (row,) = (
        compute_text_signals(documents(spark, [(1, "Go go go NOW, für $5 | today.")]))
        .drop("text")
        .collect()
    )
    assert row.asDict() == pytest.approx(
        {
            "n_tokens": 8,
            "lettered": 6 / 8,
            "symbolic": 2 / 8,
            "shouted": 1 / 8,
            "plain": 4 / 8,
            "brief": 3 / 8,
            "stops": 1 / 8,
            "stuttered": 1 / 8,
            "commonest": 2 / 8,
            "variety": np.log(7) / np.log(8),
        }
    )


def test_held_out_predictions_match_true_labels(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    model = train_quality_model(
        documents(spark, [row for row in rows if row[0] not in true_labels]),
        training_docs=500,
    )
    scored_rows = score_quality(
        documents(spark, [row for row in rows if row[0] in true_labels]), model
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.keep == label
                    for row in scored_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.93
        )


def test_keeps_nearly_all_documents_in_clean_corpus(spark):
    good_ids = {
        doc_id
        for doc_id, label in read_sample_rows("labels", "doc_id", "quality")
        if label
    }
    docs = documents(
        spark,
        [
            row
            for row in read_sample_rows("documents", "doc_id", "text")
            if row[0] in good_ids
        ],
    )
    assert score_quality(docs, train_quality_model(docs)).where(
        "keep"
    ).count() > 0.97 * len(good_ids)


def test_duplicate_texts_do_not_degrade_scores(spark, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_BYTES", 1_000)
    good_text = (
        "The old mill by the river was shut in May, and we had to go on to the next town. "
        * 3
    )
    bad_text = "$$$ ### " * 30
    docs = documents(
        spark, [(0, good_text), *((doc_id, bad_text) for doc_id in range(1, 500))]
    )
    scores = dict(
        score_quality(docs, train_quality_model(docs))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > 0.8 and scores[1] < 0.2


def test_duplicate_rows_do_not_shrink_training_sample(spark):
    good_text = (
        "The old mill by the river was shut in May, and we had to go on to the next town. "
        * 3
    )
    docs = documents(spark, [(0, good_text), (1, "$$$ ### " * 30)] * 2_000)
    scored_df = score_quality(docs, train_quality_model(docs, training_docs=100))
    assert count_rows_by(scored_df, "doc_id", "keep") == {
        (0, True): 2_000,
        (1, False): 2_000,
    }


def test_label_model_is_fixed_point_of_expectation_maximisation(spark):
    rows = (
        np.random.default_rng(1).choice([-1, 0, 1, 1], (200, 3)).tolist()
        + [[-1, -1, -1]] * 40
        + [[1, 1, 1]] * 90
    )
    model = fit_label_model(spark.createDataFrame(pa.table({"votes": rows})), 3)

    def likelihood(votes, accuracies, label):
        return np.prod(
            [
                accuracy if vote == label else 1 - accuracy
                for vote, accuracy in zip(votes, accuracies)
                if vote
            ]
        )

    def estimate_accuracies(weights, label):
        votes_by_labeler = [
            [(weight, votes[i]) for weight, votes in zip(weights, rows) if votes[i]]
            for i in range(3)
        ]
        return [
            (sum(w for w, vote in weighted_votes if vote == label) + 3)
            / (sum(w for w, _ in weighted_votes) + 4)
            for weighted_votes in votes_by_labeler
        ]

    odds = [
        model.good_share
        * likelihood(votes, model.accuracy_on_good, 1)
        / ((1 - model.good_share) * likelihood(votes, model.accuracy_on_bad, -1))
        for votes in rows
    ]
    posteriors = [ratio / (1 + ratio) for ratio in odds]
    assert model.good_share == pytest.approx(
        (sum(posteriors) + 1) / (len(rows) + 2), abs=1e-6
    )
    assert model.accuracy_on_good == pytest.approx(
        estimate_accuracies(posteriors, 1), abs=1e-6
    )
    assert model.accuracy_on_bad == pytest.approx(
        estimate_accuracies([1 - p for p in posteriors], -1), abs=1e-6
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "blank", "empty"]
)
def test_scores_every_row(spark, tmp_path, rows):
    scores = list(
        count_rows_by(
            quality_scores(spark, write_corpus(spark, tmp_path, rows))
        ).elements()
    )
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scores)
    assert all(score == 0 for doc_id, score, _ in scores if doc_id in (900, 901, 902))
