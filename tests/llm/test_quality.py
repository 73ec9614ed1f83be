import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import with_conflicting_columns
from tillwatch.llm import quality
from tillwatch.llm.label_model import Labeller, fit_label_model
from tillwatch.llm.quality import QualityModel, QualitySettings, fit_quality_model
from tillwatch.llm.queries import quality_scores
from tillwatch.llm.words import CharacterTable, WordBatch
from tillwatch.sources.parquet import read_table

DOCS_SCHEMA = "doc_id long, text string"
PROSE = "The river rises in the hills and runs to the sea. It is slow in summer, and boats tie up along its banks."


@pytest.fixture(scope="module")
def alphabet() -> CharacterTable:
    return CharacterTable()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Fit a quality model on a sample of the unlabelled documents."""
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(
        docs.join(labels, "doc_id", "anti"), QualitySettings(sample_rows=500)
    )


def compute_keep_rates(scored_df, labels_df) -> dict[int, float]:
    return dict(
        collect_sorted_rows(
            scored_df.join(labels_df, "doc_id")
            .groupBy("quality")
            .agg(expr("avg(int(keep))"))
        )
    )


def test_held_out_accuracy(spark, sample_dir, model):
    scored_df = model.score(read_table(spark, sample_dir, "documents"))
    keep_rates = compute_keep_rates(scored_df, read_table(spark, sample_dir, "labels"))
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = QualityModel.load(spark, str(tmp_path))
    docs = table(spark, [(1, PROSE), (2, PROSE.upper())], DOCS_SCHEMA)
    assert collect_sorted_rows(loaded_model.score(docs)) == collect_sorted_rows(
        model.score(docs)
    )
    assert list(loaded_model.labels.accuracies) == list(model.labels.accuracies)


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    keep_rates = compute_keep_rates(
        quality_scores(spark, sample_dir), read_table(spark, sample_dir, "labels")
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_keeps_all_documents_in_clean_corpus(spark, sample_dir):
    good_labels_df = read_table(spark, sample_dir, "labels").filter("quality = 1")
    docs = read_table(spark, sample_dir, "documents").join(
        good_labels_df, "doc_id", "semi"
    )
    assert fit_quality_model(docs).score(docs).filter("NOT keep").count() == 0


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.8, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    votes_df = spark.createDataFrame(pa.table(dict(zip("abcde", votes.T))))
    label_model = fit_label_model(
        votes_df,
        [Labeller(name, bad=f"{name} < 0", good=f"{name} > 0") for name in "abcde"],
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.8, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert ((label_model.posterior(votes) >= 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.02


def test_edge_case_documents(spark, model):
    # The last two texts are synthetic spam.
    texts = [
        None,
        "",
        " \n ",
        PROSE,
        "Yes.",
        "buy " * 300_000,
        "WIN!! BIG!! NOW!! " * 30,
    ]
    docs = [(None, PROSE), *enumerate(texts), (3, PROSE)]
    scored_df = model.score(
        with_conflicting_columns(
            table(spark, docs, DOCS_SCHEMA), "keep", "quality_score", "words"
        )
    )
    assert collect_sorted_rows(scored_df.filter("keep").select("doc_id", "words")) == [
        (doc_id, "extra") for doc_id in (None, 3, 3, 4)
    ]
    assert (
        collect_sorted_rows(scored_df.filter("doc_id < 3").select("quality_score"))
        == [(0,)] * 3
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")], [(1, PROSE)] * 50])
def test_fit_on_degenerate_corpus(spark, docs):
    df = with_conflicting_columns(
        table(spark, docs, DOCS_SCHEMA), "signals", "draw", "votes", "features"
    )
    fitted_model = fit_quality_model(df, QualitySettings(sample_rows=20))
    assert fitted_model.score(table(spark, [(1, PROSE)], DOCS_SCHEMA)).first().keep
    assert fitted_model.score(df).count() == len(docs)


def test_training_sample_is_bounded_for_long_texts(spark, monkeypatch):
    samples, fit_weights = [], quality._fit_weights

    def fit_weights_spy(features, *args):
        samples.append(features)
        return fit_weights(features, *args)

    monkeypatch.setattr(quality, "_fit_weights", fit_weights_spy)
    long_docs = spark.range(60).selectExpr(
        "array_join(transform(sequence(1, 3000), at -> hex(hash(id, at))), ' ') AS text"
    )
    fitted_model = fit_quality_model(long_docs, QualitySettings(sample_features=30_000))
    assert 25_000 < len(samples[0].flatten()) <= 30_000
    assert fitted_model.labels.rows == 60


def test_signals_for_known_text(alphabet):
    (signals,) = (
        WordBatch(pa.array(["The the, THE été Été. | a1 ДА!"]), alphabet)
        .signals()
        .to_pylist()
    )
    assert {name: value * 8 for name, value in signals.items()} == {
        "words": 64,
        "plain_share": 4,
        "symbol_share": 1,
        "letterless_share": 1,
        "capitals_share": 2,
        "exclaimed_share": 1,
        "sentence_share": 1,
        "function_share": 3,
        "stutter_share": 3,
        "repeated_word_share": 3,
        "repeated_phrase_share": 0,
    }


@given(texts=st.lists(st.text() | st.text("ab .!A") | st.none(), min_size=1))
def test_signals_and_features_are_independent_of_batching(alphabet, texts):
    def featurize(batch: list) -> list:
        words = WordBatch(pa.array(batch, pa.string()), alphabet)
        signals = words.signals().to_pylist()
        features = np.transpose(words.features(1_000))
        return [
            (signals[i], features[words.text == i].tolist()) for i in range(len(batch))
        ]

    assert featurize(texts) == [featurize([text])[0] for text in texts]
    assert [signals["words"] for signals, _ in featurize(texts)] == [
        len((text or "").split()) for text in texts
    ]
