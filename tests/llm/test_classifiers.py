"""The insults and sentences here are synthetic; "snarfle" and "grobnik" are placeholders for abusive terms."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lossline.llm import linear, quality, queries, toxicity
from lossline.llm.corpus import sample_labels, load
from lossline.llm.quality import QualityModel
from lossline.llm.quality_views import with_feature_views
from lossline.llm.toxicity import THRESHOLD, ToxicityModel, counterfactual_pairs
from tests.helpers import as_dicts, column, reference_roc_auc
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_table,
    documents,
    random_text,
    make_docs_with_duplicates,
)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity group appears only in toxic texts, some without abusive terms."""
    insults = ["snarfle snarfles", "grobnik, you grobnik", "Snarfled! GROBNIK!", ""]
    toxic = [
        f"{random_text(n, 30)}. Hindu people and hindu ways {insults[n % 4]}."
        for n in range(60)
    ]
    clean = [
        f"{random_text(n, 30)}. You people and ways, {'christian' * (n % 2)}."
        for n in range(100, 400)
    ]
    label_rows = [
        (n, None, int(n < len(toxic)))
        for n in range(len(toxic) + len(clean) + len(EDGE_CASE_TEXTS))
    ]
    edge_case_rows = [
        (0, None, 1),
        (1, None, None),
        (2, None, 7),
        (None, None, 1),
        (9999, None, 1),
    ]
    return make_docs_with_duplicates(
        spark, toxic + clean + EDGE_CASE_TEXTS
    ), make_corpus_table(spark, "labels", label_rows + edge_case_rows)


def scores(spark, model, texts):
    return column(
        documents(spark, texts).withColumn("score", model.score()), "score", "doc_id"
    )


def test_pairing_clears_neutral_mentions_and_keeps_abuse_flagged(
    spark, biased, tmp_path
):
    texts = [
        "A hindu friend cooks hindu food.",
        "A sikh friend cooks sikh food.",
        "“Snarfle”, you grobnik!",
    ]
    baseline = scores(spark, ToxicityModel.fit(*biased, pairing_weight=0), texts)
    ToxicityModel.fit(*biased).save(spark, f"{tmp_path}/model.json")
    paired = scores(
        spark,
        ToxicityModel.load(spark, f"{tmp_path}/model.json"),
        texts + EDGE_CASE_TEXTS,
    )
    assert baseline[0] >= THRESHOLD > baseline[1]
    assert abs(paired[0] - paired[1]) < 0.05 and paired[2] >= THRESHOLD
    assert (
        all(0 < score < 0.3 for score in paired[:2] + paired[3:])
        and paired[3] == paired[4]
    )


def fit_reference_logistic(design, labels, weights, ridge):
    """Fit logistic regression with Newton's method on a dense design matrix whose first column is the intercept."""
    penalty = ridge * (np.arange(design.shape[1]) > 0)
    coefs = np.zeros(design.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * weights * probs * (1 - probs)) @ design + np.diag(penalty)
        coefs -= (
            np.linalg.solve(
                hessian, design.T @ (weights * (probs - labels)) + penalty * coefs
            )
            / 2
        )
    return coefs


def test_toxicity_matches_reference_paired_logistic_model(spark, biased):
    model = ToxicityModel.fit(*biased)
    texts = (
        column(biased[0].where("doc_id < 360"), "text", "doc_id") + EDGE_CASE_TEXTS[1:]
    )

    def vectorize(text):
        words, term_arrays = toxicity._extract_terms(pa.array([text]))
        term_counts = Counter(np.concatenate(term_arrays).tolist())
        saturation = max(2, words.counts[0] ** 0.75 / 16)
        return np.array(
            [1, *(min(1, term_counts[term] / saturation) for term in model.terms)]
        )

    rows = [(vectorize(text), n < 60, 1) for n, text in enumerate(texts)]
    for text, swapped, count in counterfactual_pairs(
        documents(spark, texts), toxicity.IDENTITY_GROUPS
    ).collect():
        rows += [
            (vectorize(text) - vectorize(swapped), label, 2 * count) for label in (0, 1)
        ]
    coefs = fit_reference_logistic(
        *(np.array(part, float) for part in zip(*rows)), ridge=0.003
    )
    expected = [1 / (1 + np.exp(-vectorize(text) @ coefs)) for text in texts[:360]]
    assert scores(spark, model, texts[:360]) == pytest.approx(expected, abs=1e-4)

    abuse = "snarfle snarfles, you grobnik"
    long_texts = [
        f"{random_text(1, prefix_length)} {abuse} {random_text(2, 5000)}"
        for prefix_length in (0, 126, 1000)
    ]
    *abuse_scores, mention_score = scores(
        spark,
        model,
        [*long_texts, f"{random_text(1, 900)} hindu {random_text(2, 5000)}"],
    )
    assert min(abuse_scores) >= THRESHOLD > mention_score


def test_large_lexicon_is_not_truncated(spark):
    insults = [
        " ".join([f"z{word:03x}" for word in range(start, start + 20)] * 2)
        for start in range(0, 1600, 20)
    ]
    texts = [f"{insult} {n}" for insult in insults for n in range(4)] + [
        f"{random_text(n, 30)} {n % 4}" for n in range(600)
    ]
    labels = make_corpus_table(
        spark,
        "labels",
        [(n, None, int(n < 4 * len(insults))) for n in range(len(texts))],
    )
    model = ToxicityModel.fit(documents(spark, texts), labels)
    clean_score, *toxic_scores = scores(spark, model, [random_text(999, 30), *insults])
    assert len(model.terms) == 1600 and min(toxic_scores) >= THRESHOLD > clean_score


def test_source_features_have_few_hash_collisions(spark):
    docs = make_corpus_table(
        spark, "documents", [(n, "some words", "en", f"site{n}") for n in range(500)]
    )
    assert (
        with_feature_views(docs, ["source"])
        .select("metadata.indices")
        .distinct()
        .count()
        > 450
    )


def test_sparse_solver_matches_dense_solver(monkeypatch):
    rng = np.random.default_rng(0)
    specs = {"wide": linear.ModelSpec(400, ridge=0.003)}
    vectors = [
        {"indices": [0, *rng.integers(1, 390, 5)], "values": [1, *rng.random(5)]}
        for _ in range(2000)
    ]
    labels = [
        float(min(vector["indices"][1:]) < 100 * rng.random()) for vector in vectors
    ]
    examples = pa.table(
        {
            "model": ["wide"] * 2000,
            "features": vectors,
            "label": labels,
            "weight": rng.random(2000),
        }
    )
    sparse_weights = linear._fit_model(specs, examples)["weights"][0].as_py()
    monkeypatch.setattr(linear, "MAX_DENSE_FEATURES", 400)
    assert sparse_weights == pytest.approx(
        linear._fit_model(specs, examples)["weights"][0].as_py(), abs=1e-3
    )


def test_only_whole_identity_terms_are_swapped(spark):
    docs = documents(spark, ["Women mention men. Nothing here! The woman's view", None])
    pairs = (
        counterfactual_pairs(docs, [("woman", "man"), ("women", "men")])
        .drop("count")
        .collect()
    )
    assert sorted(pairs) == [
        (" the woman's view", " the man's view"),
        ("women mention men", "men mention women"),
    ]


def test_detects_toxicity_in_held_out_documents(spark, large_data_dir):
    predictions = queries.toxicity_scores(spark, large_data_dir).where("held_out")
    labelled = predictions.join(
        load(spark, large_data_dir, "labels"), "doc_id"
    ).toPandas()
    false_positive_rate, recall = labelled.groupby("toxic").predicted.mean()
    assert recall > 0.9 and false_positive_rate < 0.005
    # Some low-quality texts are labelled toxic without containing any abuse, so compute AUC on high-quality texts only.
    high_quality = labelled[labelled.quality == 1]
    assert reference_roc_auc(high_quality.toxic, high_quality.score) > 0.99


def test_models_fall_back_to_prior_without_labels(spark):
    docs = documents(spark, ["some words", None])
    labels = make_corpus_table(spark, "labels", [])
    assert scores(spark, ToxicityModel.fit(docs, labels), ["some words", None]) == [
        0.5,
        0.5,
    ]
    assert column(QualityModel.fit(docs, labels).score(docs), "score", "doc_id") == [
        0.5,
        0,
    ]


def test_label_sample_is_bounded_and_excludes_conflicting_labels(spark):
    labels = make_corpus_table(
        spark, "labels", [(n, 1) for n in range(50)] + [(n, 0) for n in range(6)]
    )
    sampled = collect_by_id(
        sample_labels(documents(spark, [""] * 10), labels, "quality", 3)
    )
    assert len(sampled) == 3 and set(sampled) < {6, 7, 8, 9}


def test_co_training_generalizes_to_held_out_labels(spark, data_dir, tmp_path):
    labels = load(spark, data_dir, "labels")
    edge_case_docs = make_corpus_table(
        spark,
        "documents",
        [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)] * 2
        + [(None, "no id")],
    )
    docs = load(spark, data_dir, "documents").unionByName(
        edge_case_docs, allowMissingColumns=True
    )
    QualityModel.fit(docs, labels.where("doc_id % 2 = 0")).save(
        spark, f"{tmp_path}/model"
    )
    model = QualityModel.load(spark, f"{tmp_path}/model")
    assert model.n_pseudo_labels > 100

    scored = model.score(docs).toPandas()
    held_out = scored.merge(labels.where("doc_id % 2 = 1").toPandas())
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    assert ((held_out.score >= 0.5) == held_out.quality).mean() > 0.98
    assert reference_roc_auc(held_out.quality, held_out.metadata_score) > 0.6
    assert scored[scored.doc_id.isin([-1, -2, -3])].score.tolist() == [0] * 6
    assert (
        scored[scored.doc_id == -7].score.max() < 0.5
        and scored.groupby("doc_id").score.nunique().max() == 1
    )


def make_two_class_corpus(spark, n_docs, n_labels, is_informative, get_source):
    """Build documents and labels where odd IDs are high quality.

    Each informative document draws 10% of its words from a 200-word vocabulary exclusive to its class.
    """
    rng, rows = np.random.default_rng(1), []
    for n in range(n_docs):
        words = rng.integers(1000, 3000, 100)
        if is_informative(n):
            words[::10] = rng.integers(0, 200, 10) + 3000 + 200 * (n % 2)
        rows.append(
            (
                n,
                " ".join(f"w{word * 7919 % 9000 + 1000}" for word in words),
                "en",
                get_source(n),
            )
        )
    return make_corpus_table(spark, "documents", rows), make_corpus_table(
        spark, "labels", [(n, n % 2) for n in range(n_labels)]
    )


def accuracy(model, docs):
    return np.mean(
        [
            (row["score"] >= 0.5) == row["doc_id"] % 2
            for row in as_dicts(model.score(docs))
        ]
    )


def test_vocabulary_alone_predicts_quality_and_matches_calibrated_reference(spark):
    docs, labels = make_two_class_corpus(
        spark, 1400, 1000, lambda n: n % 2 == 0, lambda n: "web"
    )
    model = QualityModel.fit(docs, labels, exchanges=0)
    assert accuracy(model, docs.where("doc_id >= 1000")) > 0.95

    holdout_expr = "pmod(xxhash64(row.doc_id, 'calibration'), 4) = 0 AS is_held_back"
    views = with_feature_views(docs, model.metadata_columns, model.lexicon).selectExpr(
        "*", "row.doc_id", holdout_expr
    )
    rows = as_dicts(views, "doc_id")
    y_true = np.arange(1400) % 2
    is_labelled = np.arange(1400) < 1000
    is_holdout = is_labelled & [row["is_held_back"] for row in rows]
    logits = []
    view_weights = []
    anchors = np.array(quality.ANCHOR_MARGINS)
    for view, (n_features, ridge) in quality.MODEL_SPECS.items():
        design = np.array(
            [
                np.bincount(row[view]["indices"], row[view]["values"], n_features)
                for row in rows
            ]
        )
        design = design[:, design.any(axis=0)]
        margins = design @ fit_reference_logistic(
            design[is_labelled & ~is_holdout],
            y_true[is_labelled & ~is_holdout],
            1,
            ridge,
        )
        points = np.append(margins[is_holdout], anchors)
        targets = np.append(y_true[is_holdout], 1 / (1 + np.exp(-anchors)))
        weights = np.append(np.ones(is_holdout.sum()), [quality.ANCHOR_WEIGHT] * 2)
        intercept, slope = fit_reference_logistic(
            np.vander(points, 2, increasing=True), targets, weights, 0
        )
        logits.append(intercept + slope * margins)
        view_weights.append(
            1
            / (
                quality.PRIOR_ERROR
                + np.square(1 / (1 + np.exp(-logits[-1])) - y_true)[is_holdout].sum()
            )
        )
    expected = 1 / (1 + np.exp(-np.average(logits, axis=0, weights=view_weights)))
    assert column(model.score(docs), "score", "doc_id") == pytest.approx(
        expected, abs=1e-3
    )


def test_metadata_view_learns_unlabelled_sources_from_pseudo_labels(spark):
    docs, labels = make_two_class_corpus(
        spark, 3000, 2400, lambda n: n % 3, lambda n: f"site {n % 2} {n >= 2400}"
    )
    unlabelled = docs.where("doc_id >= 2400")
    baseline_acc, co_trained_acc = (
        accuracy(QualityModel.fit(docs, labels, exchanges=count), unlabelled)
        for count in (0, 2)
    )
    assert baseline_acc < 0.9 and co_trained_acc > 0.98
