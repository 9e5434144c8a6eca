"""Record linkage between funds that stop filing and the new ids under which they continue.

A stopping fund is profiled by its names and instruments in its last months, and a starting fund by those in
its first months. Each feature is weighted by its inverse document frequency (IDF) across all funds. The
similarity of two funds is the mean of two cosine similarities: one over name features, one over instruments.

Candidate pairs are generated by blocking. Funds that share a feature are further blocked by administrator, by
the digits of the tax id, and by each fund's rarest feature of the other kind. Common features are weak evidence,
so similarities are discounted unless the features, or a shared administrator or tax id, are rare.

A link's score is that similarity, penalized for the filing gap, for a change of administrator, and for
ambiguity (``rivals``): the number of pairs of stopping and starting funds in the smallest block the two share.
Ambiguity therefore rules out a match only in a large group of similar funds that no blocking key separates.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ADMIN, ASSET, FUND, FUND_ID, INSTRUMENT, MONTH, NAME, SHARE
from fundmix.functions.amounts import total
from fundmix.functions.labels import (
    extract_digits,
    standardize_label,
    unigrams_and_bigrams,
)
from fundmix.functions.months import month_from_index, month_index
from fundmix.network.components import connected_components
from fundmix.operators.allocation import allocation
from fundmix.operators.ordering import top_rows
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.operators.versions import current_registrations
from fundmix.storage.scratch import Saved, self_cleaning

_MONTHLY_GAP_DECAY = 0.9
_ADMIN_MISMATCH_FACTOR = 0.8
_AMBIGUITY_EXPONENT = -0.2

_FEATURE_KEYS = ["kind", "feature"]
_FEATURE_SOURCE_COLUMNS = {"name": NAME, "holdings": INSTRUMENT}


@self_cleaning
def match_successors(
    positions: DataFrame,
    registry: DataFrame,
    least_score: float = 0.3,
    within_months: int = 4,
    edge_months: int = 3,
) -> DataFrame:
    """Match funds that stopped filing one-to-one with funds that started filing.

    The successor first files one to ``within_months`` months after the predecessor's last month. A fund is
    profiled over its last or first ``edge_months``. Each link has a ``score`` from 0 to 1, along with the
    evidence an analyst needs to confirm it.
    """
    features, profiles = _build_boundary_profiles(positions, registry, edge_months)
    end_features = features.filter("stops").withColumnsRenamed(
        {FUND: "predecessor", "edge": "stopped"}
    )
    start_features = features.filter("NOT stops").withColumnsRenamed(
        {FUND: "successor", "edge": "started"}
    )
    pairs = _with_overlaps(
        _generate_candidate_pairs(
            end_features, start_features, least_score, within_months
        ),
        end_features,
        start_features,
    )
    return _match_mutual_best(
        _score_pairs(pairs, profiles).filter(F.col("score") >= least_score)
    )


def _match_mutual_best(links: DataFrame) -> DataFrame:
    """Accept links that rank first for both of their funds, then repeat on the unmatched funds."""
    # Break ties by hash so that a large group of tied links resolves in a logarithmic number of iterations.
    order = [F.desc("score"), F.xxhash64("predecessor", "successor")]
    remaining, accepted = Saved(links), []
    while remaining.count or not accepted:
        best_forward, best_backward = (
            top_rows(remaining.rows, [side], order, 1)
            for side in ("predecessor", "successor")
        )
        accepted.append(
            Saved(
                best_forward.join(
                    best_backward, ["predecessor", "successor"], "semi"
                ).select(links.columns)
            ).rows
        )
        unmatched = remaining.rows.join(accepted[-1], "predecessor", "anti").join(
            accepted[-1], "successor", "anti"
        )
        remaining = remaining.replaced_by(unmatched)
    return reduce(DataFrame.union, accepted)


@self_cleaning
def continued_allocation(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Return the monthly allocation keyed by each fund's latest id, with the original id in ``filed_as``.

    ``links`` are one-to-one pairs of ``predecessor`` and ``successor``, either proposed or confirmed. They may
    form chains of any length.
    """
    edges = Saved(links.select("predecessor", "successor").toDF("src", "dst")).rows
    members = connected_components(edges)
    last_ids = members.join(
        edges, F.col("node") == F.col("src"), "anti"
    ).withColumnRenamed("node", "last_id")
    id_mapping = members.join(last_ids, "component").select(
        F.col("node").alias("filed_as"), "last_id"
    )
    monthly = (
        allocation(positions, [MONTH])
        .withColumnRenamed(FUND_ID, "filed_as")
        .join(id_mapping, "filed_as", "left")
    )
    return monthly.select(
        F.coalesce("last_id", "filed_as").alias(FUND_ID),
        MONTH,
        "filed_as",
        ASSET,
        SHARE,
    )


def _build_boundary_profiles(
    positions: DataFrame, registry: DataFrame, edge_months: int
) -> tuple[DataFrame, DataFrame]:
    """Return the features and one profile row for each boundary month (``edge``) where a fund ``stops`` or starts."""
    first_month = F.min("first").alias("first")
    last_month = F.max("last").alias("last")
    texts = drop_null_keys(positions).unpivot(
        [FUND, MONTH], [NAME, INSTRUMENT], "kind", "text"
    )
    occurrences = texts.withColumns(
        dict.fromkeys(["first", "last"], month_index(F.col(MONTH)))
    )
    text_ranges = Saved(
        occurrences.groupBy(FUND, "kind", "text").agg(first_month, last_month)
    ).rows
    funds = Saved(
        text_ranges.groupBy(FUND).agg(first_month, last_month),
        earliest=first_month,
        latest=last_month,
    )

    registered_names = current_registrations(registry, [NAME]).join(funds.rows, FUND)
    all_texts = text_ranges.union(
        registered_names.select(FUND, F.lit(NAME), NAME, "first", "last")
    )
    features = Saved(
        _extract_features(drop_null_keys(all_texts, ["text"]))
        .groupBy(FUND, *_FEATURE_KEYS)
        .agg(first_month, last_month)
    ).rows
    idf = features.groupBy(*_FEATURE_KEYS).agg(
        F.ln((funds.count + 1) / F.count("*")).alias("rarity")
    )

    nearest_month = F.when(F.col("stops"), F.col("last")).otherwise(F.col("first"))
    boundary_features = features.join(_find_boundary_months(funds), FUND).filter(
        F.abs(nearest_month - F.col("edge")) < edge_months
    )
    weighted = Saved(
        boundary_features.drop("first", "last").join(
            prepare_for_skew_join(idf), _FEATURE_KEYS
        )
    ).rows
    profiles = Saved(
        _summarize_features(weighted, math.log(funds.count + 1) / 2).join(
            _get_affiliations(funds, registry), FUND
        )
    ).rows
    rarest_of_other_kind = F.when(
        F.col("kind") == NAME, F.col("holdings_rarest")
    ).otherwise(F.col("name_rarest"))
    blocking_cols = [F.lit("none"), F.col(ADMIN), F.col("tax_id"), rarest_of_other_kind]
    blocking_keys = [
        F.when(column.isNotNull(), F.xxhash64(F.lit(index), column))
        for index, column in enumerate(blocking_cols)
    ]
    blocked = weighted.join(profiles, [FUND, "stops"]).withColumn(
        "divisions", F.array_compact(F.array(*blocking_keys))
    )
    return Saved(blocked.select(*weighted.columns, "divisions")).rows, profiles


def _get_affiliations(funds: Saved, registry: DataFrame) -> DataFrame:
    """Return each fund's administrator and ``tax_id``, with the IDF of each across all funds."""
    affiliations = funds.rows.select(
        FUND, F.nullif(extract_digits(FUND), F.lit("")).alias("tax_id")
    )
    affiliations = affiliations.join(
        current_registrations(registry, [ADMIN]), FUND, "left"
    )
    with_idf = affiliations = Saved(affiliations).rows
    for name in (ADMIN, "tax_id"):
        idf = affiliations.groupBy(name).agg(
            F.ln((funds.count + 1) / F.count("*")).alias(f"{name}_rarity")
        )
        with_idf = with_idf.join(prepare_for_skew_join(idf), name, "left")
    return with_idf


def _find_boundary_months(funds: Saved) -> DataFrame:
    """Find the months in which funds stop filing before the data ends, or start filing after it begins."""
    stopping = funds.rows.filter(F.col("last") < funds.metrics["latest"])
    starting = funds.rows.filter(F.col("first") > funds.metrics["earliest"])
    return stopping.selectExpr(FUND, "true AS stops", "last AS edge").union(
        starting.selectExpr(FUND, "false", "first")
    )


def _extract_features(texts: DataFrame) -> DataFrame:
    """Tokenize standardized names into unigram and bigram features, and use instruments as features unchanged."""
    name_features = (
        texts.filter(F.col("kind") == NAME)
        .withColumn(
            "words",
            F.regexp_extract_all(standardize_label("text"), F.lit("[a-z0-9]+"), 0),
        )
        .withColumn("text", F.explode(unigrams_and_bigrams(F.col("words"))))
        .drop("words")
    )
    return name_features.union(
        texts.filter(F.col("kind") == INSTRUMENT)
    ).withColumnRenamed("text", "feature")


def _summarize_features(features: DataFrame, shrinkage: float) -> DataFrame:
    """Compute the squared norm of the IDF vector and the rarest feature, per fund boundary and feature kind."""
    aggregations = []
    for label, kind in _FEATURE_SOURCE_COLUMNS.items():
        idf = F.when(F.col("kind") == kind, F.col("rarity"))
        rarest = F.max_by(
            "feature", F.when(idf.isNotNull(), F.struct("rarity", "feature"))
        )
        aggregations += [
            total(idf**2).alias(f"{label}_mass"),
            rarest.alias(f"{label}_rarest"),
        ]
    return features.groupBy(FUND, "stops").agg(
        *aggregations, F.lit(shrinkage).alias("doubt")
    )


def _generate_candidate_pairs(
    end_features: DataFrame,
    start_features: DataFrame,
    least_score: float,
    within_months: int,
) -> DataFrame:
    """Generate all pairs that can reach ``least_score``, with their smallest block's pair count as ``rivals``.

    The pairs in each block are counted before the join. Blocks whose count alone rules out the score are
    pruned without losing matches: any pair that can reach the score also shares a smaller block.
    """
    join_keys = [*_FEATURE_KEYS, "division", "started"]
    expanded_ends = end_features.withColumn(
        "started",
        F.explode(F.sequence(F.col("stopped") + 1, F.col("stopped") + within_months)),
    )
    expanded_ends, start_features = (
        side.withColumn("division", F.explode("divisions"))
        for side in (expanded_ends, start_features)
    )
    both_sides = expanded_ends.select(*join_keys, "stops").union(
        start_features.select(*join_keys, "stops")
    )
    pair_count = F.count_if("stops").cast("double") * F.count_if(~F.col("stops"))
    block_sizes = both_sides.groupBy(*join_keys).agg(pair_count.alias("rivals"))
    selective_blocks = block_sizes.filter(
        F.col("rivals").between(1, least_score ** (1 / _AMBIGUITY_EXPONENT))
    )
    pairs = expanded_ends.join(prepare_for_skew_join(selective_blocks), join_keys).join(
        start_features, join_keys
    )
    return pairs.groupBy("predecessor", "successor", "stopped", "started").agg(
        F.min("rivals").alias("rivals")
    )


def _with_overlaps(
    candidates: DataFrame, end_features: DataFrame, start_features: DataFrame
) -> DataFrame:
    shared = candidates.join(end_features, ["predecessor", "stopped"]).join(
        start_features, ["successor", "started", *_FEATURE_KEYS], "semi"
    )
    squared_idf = F.col("rarity") ** 2
    dot_products = [
        total(F.when(F.col("kind") == kind, squared_idf)).alias(label)
        for label, kind in _FEATURE_SOURCE_COLUMNS.items()
    ]
    return shared.groupBy(*candidates.columns).agg(*dot_products)


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    for side, name, stops in (
        ("predecessor", "old", True),
        ("successor", "new", False),
    ):
        pairs = pairs.join(
            profiles.filter(F.col("stops") == stops)
            .select(FUND, F.struct("*"))
            .toDF(side, name),
            side,
        )
    matches = {
        name: F.col(f"old.{name}") == F.col(f"new.{name}") for name in (ADMIN, "tax_id")
    }
    affiliation_weight = sum(
        F.when(is_match, F.col(f"old.{name}_rarity") ** 2).otherwise(0)
        for name, is_match in matches.items()
    )

    def similarity(label: str) -> Column:
        """Return the cosine similarity, shrunk toward zero when either side's evidence is weak relative to ``doubt``."""
        old_sq_norm = F.col(f"old.{label}_mass")
        new_sq_norm = F.col(f"new.{label}_mass")
        sq_shrinkage = F.col("old.doubt") ** 2
        confidence = (
            (old_sq_norm + affiliation_weight)
            / (old_sq_norm + affiliation_weight + sq_shrinkage)
            * (new_sq_norm + affiliation_weight)
            / (new_sq_norm + affiliation_weight + sq_shrinkage)
        )
        return F.round(
            F.when(
                F.col(label) > 0,
                F.col(label) * F.sqrt(confidence / (old_sq_norm * new_sq_norm)),
            ).otherwise(0.0),
            6,
        )

    score = (
        (similarity("name") + similarity("holdings"))
        / 2
        * _MONTHLY_GAP_DECAY ** (F.col("started") - F.col("stopped") - 1)
        * F.when(~matches[ADMIN], _ADMIN_MISMATCH_FACTOR).otherwise(1.0)
        * F.col("rivals") ** _AMBIGUITY_EXPONENT
    )
    return pairs.select(
        "predecessor",
        "successor",
        month_from_index(F.col("stopped")).alias("last_month"),
        month_from_index(F.col("started")).alias("first_month"),
        F.round(score, 6).alias("score"),
        *(
            similarity(label).alias(f"{label}_similarity")
            for label in _FEATURE_SOURCE_COLUMNS
        ),
        matches[ADMIN].alias("same_administrator"),
        matches["tax_id"].alias("same_tax_id"),
    )
