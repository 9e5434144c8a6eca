"""Tests for the models, using direct computation, held-out data and synthetic cases mixed in with ordinary funds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundmix.models.classes import predict_fund_classes
from fundmix.models.imputation import impute_asset_types
from fundmix.models.styles import (
    CLUSTER_MEANS_TABLE,
    allocation_clusters,
    allocation_components,
)
from fundmix.models.successors import continued_allocation, match_successors
from fundmix.sources.tables import read_positions, read_table
from tests.builders import make_input_df, make_positions_df
from tests.compare import assert_same_rows, compute_exact_mixes

HOLDING_COLUMNS = "cnpj_fundo tp_ativo vl_merc_pos_final"
MONTHS_2022 = range(202201, 202213)


@pytest.fixture(params=["sample_dir", "large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_clusters_are_compact_and_centroids_are_stored(spark, warehouse, data_dir):
    mixes = compute_exact_mixes(data_dir)
    result_pdf = (
        allocation_clusters(read_positions(spark, data_dir), warehouse)
        .toPandas()
        .set_index("cnpj_fundo")
    )
    assert sorted(result_pdf.index) == sorted(mixes.index) and set(
        result_pdf["cluster_id"]
    ) == set(range(8))
    result_pdf = result_pdf.loc[mixes.index]
    centroids = mixes.groupby(result_pdf["cluster_id"]).mean()
    stored_pdf = (
        warehouse.read(CLUSTER_MEANS_TABLE)
        .toPandas()
        .set_index(["cluster_id", "tp_ativo"])
    )
    assert np.allclose(
        stored_pdf["mean_weight"].unstack()[centroids.columns], centroids
    )
    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids.to_numpy(), axis=2)
    assert np.allclose(
        result_pdf["distance"],
        distances[np.arange(len(mixes)), result_pdf["cluster_id"]],
        atol=1e-9,
    )
    assert (
        result_pdf["cluster_size"]
        == result_pdf["cluster_id"].map(result_pdf["cluster_id"].value_counts())
    ).all()
    assert (distances.argmin(axis=1) == result_pdf["cluster_id"]).mean() >= 0.95
    assert (result_pdf["distance"] ** 2).sum() <= 0.6 * (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "rows, styles, components",
    [
        ([("A", "X", 1)], 1, 0),
        ([("A", "X", 1), ("B", "X", 7), ("C", "X", -1), ("D", None, 1)], 1, 0),
        ([("A", "X", 1), ("A", "Y", 2), ("B", "X", 3), ("B", "Y", 6)], 1, 0),
        ([("A", "X", 1), ("B", "X", 2), ("C", "Y", 1)], 2, 1),
    ],
)
def test_clusters_and_components_with_few_distinct_allocations(
    spark, warehouse, rows, styles, components
):
    positions_df = make_positions_df(spark, HOLDING_COLUMNS, rows)
    clustered = allocation_clusters(positions_df, warehouse).collect()
    assert len({row.cluster_id for row in clustered}) == styles and all(
        row.distance < 1e-12 for row in clustered
    )
    assert (
        len({row.component for row in allocation_components(positions_df).collect()})
        == components
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    positions_df = read_positions(spark, sample_dir)
    registry_df = read_table(spark, sample_dir, "fund_registry")
    relabelled_df = registry_df.withColumn(
        "classe", F.expr("if(right(cnpj_fundo, 1) IN ('0', '1'), 'Other', classe)")
    )
    baseline_df = predict_fund_classes(positions_df, registry_df)
    result_df = predict_fund_classes(positions_df, relabelled_df)
    assert_same_rows(
        baseline_df.select("cnpj_fundo", "predicted_class"),
        result_df.select("cnpj_fundo", "predicted_class"),
    )


@pytest.mark.parametrize(
    "registered, predicted",
    [([("f0", "Ouro")], None), ([("f0", "Ouro"), ("f2", "Caixa")], "Caixa")],
)
def test_class_prediction_with_zero_or_one_training_fund(spark, registered, predicted):
    positions_df = make_positions_df(
        spark, HOLDING_COLUMNS, [("f0", "X", 1), ("f2", "Y", 1), ("f3", "X", 1)]
    )
    result_df = predict_fund_classes(
        positions_df,
        make_input_df(spark, "fund_registry", "cnpj_fundo classe", registered),
    )
    assert [row.predicted_class for row in result_df.collect()] == [predicted] * 3


def test_imputes_types_for_unseen_descriptions_and_blocks_from_training_data_only(
    spark,
):
    training = [
        (4, "ON ALFA", "Ações"),
        (4, "ON BETA", "Ações"),
        (4, "ON GAMA", "Ações"),
        (4, "CALL ALFA", "Opções"),
    ]
    holdout = [
        (4, "call delta", "Ouro"),
        (4, "filler " * 900 + "CALL", None),
        (4, "???", None),
        (7, "CALL", "Ouro"),
    ]
    rows = [(202212, *row) for row in training] + [
        (202301, *row) for row in holdout * 9
    ]
    actual = impute_asset_types(
        make_positions_df(spark, "ref_month block_no ds_ativo tp_ativo", rows)
    ).collect()
    predicted = {(row.block_no, row.ds_ativo): row.predicted_type for row in actual}
    assert [predicted[row[:2]] for row in holdout] == [
        "Opções",
        "Opções",
        "Ações",
        "Ações",
    ]


@pytest.mark.parametrize("pairs", [21, 2000])
def test_identical_funds_are_disambiguated_by_administrator(spark, pairs):
    month_by_prefix = {"old": 202201, "new0": 202202}
    rows = [
        (f"{prefix}{n}", "CLONE FI", month_by_prefix[prefix], code)
        for prefix in month_by_prefix
        for n in range(pairs)
        for code in "pqr"
    ]
    registry_rows = [
        (f"{prefix}{n}", n) for prefix in month_by_prefix for n in range(pairs)
    ]
    positions_df = make_positions_df(
        spark, "cnpj_fundo denom_social ref_month cd_ativo", rows
    )
    result_df = match_successors(
        positions_df,
        make_input_df(spark, "fund_registry", "cnpj_fundo admin_id", registry_rows),
    )
    assert_same_rows(
        result_df.select("predecessor", "successor"),
        [(f"old{n}", f"new0{n}") for n in range(pairs)],
    )


def test_falls_back_to_second_candidate_when_best_is_already_matched(spark):
    holdings = {
        ("winner", 202201): "abcdef",
        ("loser", 202201): "abcdex",
        ("first", 202202): "abcdef",
    }
    holdings |= {("second", 202202): "abcxyz"}
    rows = [
        (fund, "FUNDO IPÊ", month, code)
        for (fund, month), codes in holdings.items()
        for code in codes
    ]
    rows += [
        (f"steady{n}", f"K{n}", month, f"s{n}")
        for n in range(40)
        for month in (202201, 202202)
    ]
    positions_df = make_positions_df(
        spark, "cnpj_fundo denom_social ref_month cd_ativo", rows
    )
    result_df = match_successors(
        positions_df, make_input_df(spark, "fund_registry", "cnpj_fundo", [])
    )
    assert_same_rows(
        result_df.select("predecessor", "successor"),
        [("winner", "first"), ("loser", "second")],
    )


def test_matches_successors_by_name_or_holdings_without_false_positives(spark):
    def make_rows(fund_id, fund_name, months, instruments):
        return [
            (fund_id, fund_name, month, instrument)
            for month in months
            for instrument in ["everywhere", *instruments]
        ]

    rows = [
        row
        for n in range(40)
        for row in make_rows(f"steady{n}", f"FUNDO K{n} FI", MONTHS_2022, [f"s{n}"])
    ]
    rows += make_rows("old", "FUNDO ÁGUIA AZUL FI", MONTHS_2022[:4], "abc")
    rows += make_rows("new", "NOVO FUNDO AGUIA AZUL FI", MONTHS_2022[4:], "abd")
    rows += make_rows("weaker", "FUNDO AGUIA AZUL II FI", MONTHS_2022[5:], "z")
    rows += make_rows("nameless", None, MONTHS_2022[:6], "ghijkl") + make_rows(
        "renamed", "FUNDO ONÇA FI", MONTHS_2022[7:], "ghijkl"
    )
    rows += make_rows("long gone", "FUNDO TATU BOLA FI", MONTHS_2022[:1], "mno")
    rows += make_rows("too late", "FUNDO TATU BOLA FI", MONTHS_2022[9:], "mno")
    # Many funds that stop or start filing and share only the name tokens and holding common to all funds.
    rows += [
        row
        for n in range(40)
        for row in make_rows(
            f"generic{n}", "FUNDO FI", MONTHS_2022[:3] if n % 2 else MONTHS_2022[3:], []
        )
    ]
    # Many funds with identical names and holdings, so any match between them is ambiguous.
    rows += [
        row
        for n in range(50)
        for row in make_rows(
            f"clone{n}",
            "CLONE FI",
            MONTHS_2022[:8] if n % 2 else MONTHS_2022[8:],
            "pqrstu",
        )
    ]
    registry_df = make_input_df(
        spark,
        "fund_registry",
        "cnpj_fundo admin_id",
        [("old", 1), ("new", 1), ("weaker", 2)],
    )
    result_df = match_successors(
        make_positions_df(spark, "cnpj_fundo denom_social ref_month cd_ativo", rows),
        registry_df,
    )
    assert_same_rows(
        result_df.select(
            "predecessor",
            "successor",
            "last_month",
            "first_month",
            "same_administrator",
        ),
        [
            ("old", "new", 202204, 202205, True),
            ("nameless", "renamed", 202206, 202208, None),
        ],
    )


def test_continued_allocation_resolves_chain_to_final_successor(spark):
    rows = [
        ("z", 202201, "X", 1),
        ("a", 202202, "Y", 2),
        ("m", 202203, "Y", 3),
        ("other", 202201, "X", 4),
    ]
    successors_df = spark.createDataFrame(
        [("z", "a"), ("a", "m")], ["predecessor", "successor"]
    )
    result_df = continued_allocation(
        make_positions_df(
            spark, "cnpj_fundo ref_month tp_ativo vl_merc_pos_final", rows
        ),
        successors_df,
    )
    expected = [
        (fund if fund == "other" else "m", month, fund, label, 1.0)
        for fund, month, label, _ in rows
    ]
    assert_same_rows(result_df, expected)
