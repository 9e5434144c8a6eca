"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features need a lexicon, and no fixed list fits every language and community, so training first learns the
word stems associated with toxic examples. Training features are then computed with out-of-fold lexicons, so
they match what the classifier will see on unseen text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.llm.abuse_features import distinct_words, measure
from fundmix.llm.batches import add_batch_columns, sanitize_text, temp_column_name
from fundmix.llm.minhash import MinHashConfig
from fundmix.llm.near_dedup import find_near_duplicates
from fundmix.llm.sampling import hash_sample
from fundmix.storage.scratch import Saved, cached, scratch_scope

# Maximum number of labelled documents used for training. They are sampled by id hash, regardless of label.
MAX_EXAMPLES = 20_000

THRESHOLD = 0.5

_NUM_FOLDS = 4
# Use word bigrams: with longer shingles, a single changed word would stop short texts from matching.
_NEAR_DUPLICATE_CONFIG = MinHashConfig(shingle_words=2)
_SHORTEST_TERM, _LONGEST_TERM = 3, 14
# Maximum number of distinct words per document that count towards a stem's frequency.
_MAX_TERM_FREQUENCY = 3
# Minimum log-likelihood ratio and odds ratio for a term. The former is rarely reached by chance across all stems.
_LEAST_EVIDENCE, _LEAST_ODDS = 12.0, 20.0
_MIN_EXAMPLES_PER_LEAF = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. Unless training saw both classes, ``trees`` is None and every text scores ``base_rate``."""

    terms: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on documents (``doc_id``, ``text``) and at most ``max_examples`` labels (``doc_id``, ``toxic``).

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate ids and texts count once, as toxic
    if any of their labels is toxic. Each group of near-duplicates, linked by sharing 80% of their word bigrams,
    contributes one example per label. If there are no examples, every text scores 0.
    """
    with scratch_scope():
        deduplicated = _deduplicate_examples(
            Saved(_sample_labelled_texts(documents, labels, max_examples)).rows
        )
        examples = Saved(
            add_batch_columns(
                deduplicated, F.col("text"), distinct_words, "words array<string>"
            )
        ).rows
        metadata = (
            examples.select("example", "fold", "label", F.size("words").alias("size"))
            .toArrow()
            .to_pandas()
        )
        if metadata["label"].nunique() < 2:
            return ToxicityModel([], float(metadata["label"].any()))
        metadata = metadata.set_index("example").sort_index()
        term_counts = _count_candidate_terms(examples, metadata).join(
            metadata, "example"
        )

        folds = []
        for fold in range(_NUM_FOLDS):
            terms = list(
                _select_lexicon_terms(
                    term_counts[term_counts["fold"] != fold],
                    metadata[metadata["fold"] != fold],
                )
            )
            folds.append(
                _with_features(
                    examples.where(F.col("fold") == fold), terms, "text", "features"
                )
            )
        featurized = reduce(DataFrame.union, folds).select(
            "example", "fold", "label", "features"
        )
        # The training set is small and narrow, so a single sorted partition is both fastest and deterministic.
        with cached(
            featurized.repartition(1).sortWithinPartitions("example")
        ) as training:
            return ToxicityModel(
                list(_select_lexicon_terms(term_counts, metadata)),
                metadata["label"].mean(),
                *_fit_calibrated_classifier(training, metadata),
            )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    sampled = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label")),
        "doc_id",
        max_examples,
    )
    joined = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    by_id = joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    by_text = by_id.groupBy("text").agg(F.max("label").alias("label"))
    return by_text.withColumn("example", F.xxhash64("text"))


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    """Keep one text per label in each near-duplicate group, so that heavily duplicated texts cannot dominate.

    Both labels are kept because two near-duplicates may differ only by an insult. They share a ``fold`` to
    prevent leakage: neither is featurized with a lexicon learnt from the other.
    """
    groups = find_near_duplicates(
        texts.selectExpr("example AS doc_id", "text"), _NEAR_DUPLICATE_CONFIG
    )
    members = texts.select("example", "label").join(
        groups.selectExpr("doc_id AS example", "component_id"), "example"
    )
    representatives = members.groupBy("component_id", "label").agg(
        F.min("example").alias("example")
    )
    return texts.join(
        F.broadcast(
            representatives.select(
                "example", F.pmod("component_id", _NUM_FOLDS).alias("fold")
            )
        ),
        "example",
    )


def _expected_toxic_share(
    metadata: pd.DataFrame, weights: np.ndarray | float = 1.0
) -> float:
    """Return the share of a term's occurrences expected by chance in toxic examples, weighting those by ``weights``."""
    sizes = metadata["size"].to_numpy()
    is_toxic = metadata["label"].to_numpy() == 1
    toxic_size = (sizes * weights)[is_toxic].sum()
    return float((toxic_size + 1) / (toxic_size + sizes[~is_toxic].sum() + 2))


def _count_candidate_terms(examples: DataFrame, metadata: pd.DataFrame) -> pd.DataFrame:
    """Count occurrences (``uses``) of each candidate stem per example. The number of candidates is not capped."""
    occurrences = _explode_stems(examples)
    # Non-toxic occurrences only lower a stem's score, so prune on toxic examples before counting the rest.
    candidates = _select_significant_terms(occurrences.where("label = 1"), metadata)
    significant = _select_significant_terms(
        occurrences.join(F.broadcast(candidates), "term"), metadata
    )
    matched = occurrences.join(F.broadcast(significant), "term")
    return (
        matched.groupBy("term", "example")
        .agg(F.count("*").alias("uses"))
        .toArrow()
        .to_pandas()
    )


def _explode_stems(examples: DataFrame) -> DataFrame:
    """Explode words into one row per stem, capped at ``_MAX_TERM_FREQUENCY`` rows per stem and example."""
    ordered = examples.withColumn(
        "word",
        F.sort_array(F.transform("words", lambda word: F.concat(word, F.lit(" ")))),
    )
    # Sorted words sharing a stem are adjacent, so a word exceeds the cap if the lagged word has the same stem.
    lagged_words = F.concat(
        F.array_repeat(F.lit(""), _MAX_TERM_FREQUENCY), "word"
    ).alias("earlier")
    words = ordered.select(
        "example", "fold", "label", F.inline(F.arrays_zip("word", lagged_words))
    )
    lengths = F.sequence(
        F.lit(_SHORTEST_TERM), F.least(F.length("word"), F.lit(_LONGEST_TERM))
    )
    stems = words.where(F.length("word") > _SHORTEST_TERM).withColumn(
        "length", F.explode(lengths)
    )
    stems = stems.withColumn("term", F.substring("word", 1, F.col("length")))
    return stems.where(~F.startswith("earlier", "term")).select(
        "term", "example", "fold", "label"
    )


def _select_significant_terms(
    occurrences: DataFrame, metadata: pd.DataFrame
) -> DataFrame:
    """Return terms that reach the log-likelihood ratio threshold on all examples or with any one fold held out."""

    def score_without_fold(held_out_fold: int) -> Column:
        toxic_count, clean_count = (
            F.expr(f"count_if(fold != {held_out_fold} AND label = {label})")
            for label in (1, 0)
        )
        return _log_likelihood_ratio(
            toxic_count,
            clean_count,
            _expected_toxic_share(metadata[metadata["fold"] != held_out_fold]),
            F,
        )

    # The extra fold is empty, so holding it out scores the full dataset.
    max_llr = F.greatest(*map(score_without_fold, range(_NUM_FOLDS + 1))).alias(
        "evidence"
    )
    return (
        occurrences.groupBy("term")
        .agg(max_llr)
        .where(F.col("evidence") >= _LEAST_EVIDENCE)
        .select("term")
    )


def _log_likelihood_ratio(
    toxic_count, clean_count, expected_share: float, functions=np
):
    """Return the log-likelihood ratio of a term's counts against chance, negative if under-represented in toxic texts.

    The counts are numbers, or columns if Spark's ``functions`` module is passed.
    """
    total = toxic_count + clean_count + 1e-9
    log = functions.log
    ratio = toxic_count * log(
        (toxic_count + 1e-9) / (total * expected_share)
    ) + clean_count * log((clean_count + 1e-9) / (total * (1 - expected_share)))
    return ratio * functions.sign(toxic_count - total * expected_share)


def _odds_ratio(toxic_count: float, clean_count: float, expected_share: float) -> float:
    return toxic_count / expected_share * (1 - expected_share) / (clean_count + 0.5)


def _select_lexicon_terms(
    term_counts: pd.DataFrame, metadata: pd.DataFrame
) -> Iterator[str]:
    """Select terms greedily, in descending order of log-likelihood ratio.

    An example's weight is halved for each selected term it contains, which excludes the ordinary words of a
    passage shared by several toxic texts. The odds ratio uses the reweighted toxic share as its baseline, so
    toxic texts in one language do not raise the threshold for stems in another.
    """
    expected_share = _expected_toxic_share(metadata)
    weights = np.ones(len(metadata))
    term_counts = term_counts.sort_values(["term", "example"])
    example_idx = metadata.index.get_indexer(term_counts["example"])
    toxic_counts, clean_counts = (
        (term_counts["uses"] * (term_counts["label"] == label)).to_numpy()
        for label in (1, 0)
    )
    postings = term_counts.groupby("term").indices
    selected = []
    llr_by_term = {
        term: _log_likelihood_ratio(
            toxic_counts[rows].sum(), clean_counts[rows].sum(), expected_share
        )
        for term, rows in postings.items()
    }
    for term in sorted(
        postings, key=lambda term: (-llr_by_term[term], -len(term), term)
    ):
        rows = postings[term]
        counts = (
            toxic_counts[rows] @ weights[example_idx[rows]],
            clean_counts[rows].sum(),
        )
        is_significant = (
            _log_likelihood_ratio(*counts, expected_share) >= _LEAST_EVIDENCE
        )
        is_predictive = (
            is_significant
            and _odds_ratio(*counts, _expected_toxic_share(metadata, weights))
            >= _LEAST_ODDS
        )
        if is_predictive and not any(
            term.startswith(other) or other.startswith(term) for other in selected
        ):
            weights[example_idx[rows]] /= 2
            selected.append(term)
            yield term


def _with_features(
    df: DataFrame, terms: list[str], text_col: str, output_col: str
) -> DataFrame:
    featurized = add_batch_columns(
        df,
        sanitize_text(text_col),
        partial(measure, terms),
        f"{output_col} array<double>",
    )
    return featurized.withColumn(output_col, array_to_vector(F.col(output_col)))


def _fit_calibrated_classifier(
    training: DataFrame, metadata: pd.DataFrame
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    """Fit the classifier and calibrate it on a held-out fold. If a class is too rare, both steps use all rows."""
    counts = pd.crosstab(metadata["fold"] == 0, metadata["label"])
    can_hold_out = (
        counts.size == 4 and counts.to_numpy().min() >= 2 * _MIN_EXAMPLES_PER_LEAF
    )
    fit_df, calibration_df = (
        (training.where("fold != 0"), training.where("fold = 0"))
        if can_hold_out
        else (training,) * 2
    )
    booster = GBTClassifier(
        maxIter=15,
        maxDepth=3,
        stepSize=0.2,
        minInstancesPerNode=_MIN_EXAMPLES_PER_LEAF,
        seed=1,
    )
    trees = booster.setCheckpointInterval(-1).fit(fit_df)
    margins = trees.transform(calibration_df).select("label", "rawPrediction")
    return trees, IsotonicRegression(featuresCol="rawPrediction", featureIndex=1).fit(
        margins
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col``, the calibrated probability that the text is toxic.

    Null and empty texts are scored like any text with no abuse signals.

    Texts are never truncated, and no shuffle is needed. Returns one row per input row, including duplicates and
    rows with nulls; empty input gives empty output. An existing column with the output name is overwritten.
    """
    if model.trees is None:
        return documents.withColumn(score_col, F.lit(model.base_rate))
    features_col = temp_column_name()
    margin_col = temp_column_name()
    calibrated_col = temp_column_name()
    trees = (
        model.trees.copy().setFeaturesCol(features_col).setRawPredictionCol(margin_col)
    )
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(margin_col)
        .setPredictionCol(calibrated_col)
    )
    featurized = _with_features(documents, model.terms, text_col, features_col)
    scored = calibration.transform(
        trees.setProbabilityCol("").setPredictionCol("").transform(featurized)
    )
    return scored.withColumn(score_col, F.col(calibrated_col)).drop(
        features_col, margin_col, calibrated_col
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_toxicity(documents, model, text_col, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
