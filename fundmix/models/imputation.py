"""Imputation of missing asset types from a position's block and description."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import (
    BLOCK,
    DESCRIPTION,
    FUND,
    FUND_TOTAL,
    MONTH,
    SHARE,
    TYPE,
    VALUE,
)
from fundmix.functions.amounts import safe_divide, total
from fundmix.functions.labels import unigrams_and_bigrams
from fundmix.operators.allocation import (
    TYPE_VALUE,
    merge_type_sums,
    sum_by_type,
    with_shares,
)
from fundmix.operators.positions import drop_null_keys, rename_outputs
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.scratch import Saved

_TEXT_KEYS = [BLOCK, DESCRIPTION]

# Added to every description, so that one with only unknown words gets its block's most frequent type.
_BIAS_FEATURE = ""

# Controls how sharply a feature is down-weighted when it occurs with several types.
_VOTE_EXPONENT = 3


def impute_asset_types(positions: DataFrame, test_from: int = 202301) -> DataFrame:
    """Predict the asset type for each block and description, and evaluate it on months from ``test_from`` onwards.

    Training uses only rows from earlier months that have a type. A description seen in training gets its most
    frequent type. Otherwise, each unigram and bigram votes for the types it occurred with in that block, weighted
    by how concentrated it is on one type and by how many descriptions contain it. The model is a DataFrame
    applied with a regular join, so the vocabulary size is not limited.
    """
    is_test = (F.col(MONTH) >= test_from).alias("is_test")
    counts = Saved(
        drop_null_keys(positions, [DESCRIPTION])
        .groupBy(*_TEXT_KEYS, TYPE, is_test)
        .count()
    ).rows
    training = drop_null_keys(counts, [TYPE]).filter(~F.col("is_test"))

    unseen = counts.join(training, _TEXT_KEYS, "anti").select(*_TEXT_KEYS).distinct()
    votes = _explode_features(unseen).join(
        prepare_for_skew_join(_learn_feature_weights(training)), [BLOCK, "cue"]
    )
    vote_totals = (
        votes.groupBy(*_TEXT_KEYS, TYPE)
        .agg(F.sum("vote").alias("votes"))
        .union(training.drop("is_test"))
    )
    top_type = F.min_by(TYPE, F.struct(-F.col("votes"), TYPE))
    type_by_text = vote_totals.groupBy(*_TEXT_KEYS).agg(top_type.alias("elected"))
    most_frequent_type = (
        training.groupBy(TYPE).agg(F.sum("count").alias("votes")).agg(top_type).scalar()
    )

    predicted = counts.join(type_by_text, _TEXT_KEYS, "left").withColumn(
        "predicted_type", F.coalesce("elected", most_frequent_type)
    )
    is_labelled_test = F.col("is_test") & F.col(TYPE).isNotNull()
    row_count = F.col("count")
    return predicted.groupBy(*_TEXT_KEYS, "predicted_type").agg(
        total(F.when(F.col(TYPE).isNull(), row_count)).alias("untyped_rows"),
        total(F.when(is_labelled_test, row_count)).alias("test_rows"),
        total(
            F.when(
                is_labelled_test & (F.col(TYPE) == F.col("predicted_type")), row_count
            )
        ).alias("test_hits"),
    )


def imputed_allocation(positions: DataFrame, proposals: DataFrame) -> DataFrame:
    """Compute the allocation after filling each missing type with the ``predicted_type`` for its description.

    ``imputed_share`` is the part of each share that comes from imputed positions. ``proposals`` has one row per
    block and description; untyped positions with no match still count only towards the fund's total.
    """
    untyped_text = [
        F.when(F.col(TYPE).isNull(), F.col(name)).alias(name) for name in _TEXT_KEYS
    ]
    sums = Saved(
        sum_by_type(positions.select(FUND, TYPE, VALUE, *untyped_text), _TEXT_KEYS)
    ).rows
    # Most rows need no imputation. They bypass the join, where their shared null join key would cause skew.
    has_description = F.col(DESCRIPTION).isNotNull()
    joined = sums.filter(has_description).join(
        prepare_for_skew_join(proposals.select(*_TEXT_KEYS, "predicted_type")),
        _TEXT_KEYS,
        "left",
    )
    imputed = joined.withColumns(
        {TYPE: F.col("predicted_type"), "imputed": F.col(TYPE_VALUE)}
    )
    combined = sums.filter(~has_description).unionByName(
        imputed, allowMissingColumns=True
    )
    shares = drop_null_keys(
        with_shares(merge_type_sums(combined, also_sum=["imputed"])), [TYPE]
    )
    imputed_share = safe_divide(F.zeroifnull("imputed"), FUND_TOTAL).alias(
        "imputed_share"
    )
    return rename_outputs(shares.select(FUND, TYPE, SHARE, imputed_share))


def _explode_features(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(F.lower(DESCRIPTION), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return tokenized.withColumn(
        "cue",
        F.explode(F.array_append(unigrams_and_bigrams(F.col("words")), _BIAS_FEATURE)),
    ).drop("words")


def _learn_feature_weights(training: DataFrame) -> DataFrame:
    """Compute each feature's ``vote`` per block and type, as a decimal so that sums are deterministic."""
    features = _explode_features(training)
    counts = features.groupBy(BLOCK, "cue", TYPE).agg(
        F.sum("count").alias("rows"), F.count("*").alias("texts")
    )
    feature_window = Window.partitionBy(BLOCK, "cue")
    type_shares = counts.withColumns(
        {
            "part": F.col("rows") / F.sum("rows").over(feature_window),
            "texts": F.sum("texts").over(feature_window),
        }
    )
    feature_weight = F.pow(
        F.max("part").over(feature_window), _VOTE_EXPONENT
    ) * F.log1p("texts")
    return type_shares.select(
        BLOCK,
        "cue",
        TYPE,
        (feature_weight * F.col("part")).cast("decimal(12,9)").alias("vote"),
    )
