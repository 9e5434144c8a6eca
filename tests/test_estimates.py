"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmix.analytics.mirrors import choose_lsh_params, mirror_portfolios
from fundmix.analytics.peers import nearest_funds
from fundmix.analytics.sketches import (
    distinct_holders,
    heavy_instruments,
    store_holder_sketches,
)
from fundmix.queries import analytics, fragments
from tests.builders import make_positions_df
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    compute_exact_mixes,
    collect_rows,
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_holders(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT tp_ativo, time_span, count(*), count(DISTINCT cnpj_fundo), count(DISTINCT cd_ativo)
           FROM (SELECT *, unnest([ref_month, ref_month // 100]) AS time_span FROM fund_positions)
           WHERE cnpj_fundo IS NOT NULL AND tp_ativo IS NOT NULL GROUP BY ALL"""
    )
    actual = collect_rows(analytics.approx_distinct_holders(spark, data_dir))
    for estimate, expected in zip(
        sorted(actual), sorted(exact.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark, warehouse):
    df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id) AS cnpj_fundo",
        "string(id % 9000) AS cd_ativo",
        "'X' AS tp_ativo",
        "int(202201 + id % 2) AS ref_month",
    )
    estimates = []
    for variant_df in (
        df,
        df.union(df).repartition(5),
        df.sortWithinPartitions(F.desc("cnpj_fundo")),
    ):
        store_holder_sketches(variant_df, warehouse)
        estimates.append(
            sorted(collect_rows(distinct_holders(warehouse).drop("position_rows")))
        )
    assert estimates[0] == estimates[1] == estimates[2]
    assert estimates[0][0][1:] == (
        2022,
        pytest.approx(60_000, rel=0.03),
        pytest.approx(9000, rel=0.03),
    )


def test_share_quantiles(spark, data_dir):
    shares_sql = f"SELECT tp_ativo, list(share ORDER BY share) FROM {fragments.MONTHLY_SHARES} WHERE total <> 0"
    shares = dict(
        connect_duckdb(data_dir)
        .sql(f"{shares_sql} AND tp_ativo IS NOT NULL GROUP BY ALL")
        .fetchall()
    )
    actual = sorted(collect_rows(analytics.approx_share_quantiles(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (label, p) for label in sorted(shares) for p in (5, 25, 50, 75, 95, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for label, percentile, count, share in actual:
        assert count == len(shares[label])
        epsilon = abs(share) * 1e-12
        min_rank = bisect_left(shares[label], share - epsilon) + 1
        max_rank = bisect_right(shares[label], share + epsilon)
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_heavy_instruments(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT ref_month, cd_ativo, sum(count(*)) OVER (PARTITION BY ref_month), count(*)
           FROM fund_positions WHERE cd_ativo IS NOT NULL GROUP BY ref_month, cd_ativo"""
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(analytics.approx_heavy_instruments(spark, data_dir))
    }
    for month, instrument, month_total, exact_count in exact.fetchall():
        estimate = estimates.pop((month, instrument, month_total), None)
        if estimate is None:
            assert exact_count < 0.005 * month_total
        else:
            assert (
                exact_count >= 0.004 * month_total
                and abs(estimate - exact_count) <= 0.001 * month_total
            )
    assert not estimates


def test_heavy_instruments_when_cardinality_exceeds_sketch_capacity(spark):
    instrument_expr = "CASE WHEN id % 10000 < 50 THEN 'in' WHEN id % 10000 < 89 THEN 'out' ELSE string(id) END AS cd_ativo"
    [actual] = heavy_instruments(
        spark.range(500_000).selectExpr("202201 AS ref_month", instrument_expr)
    ).collect()
    assert actual.cd_ativo == "in" and abs(actual.estimated_rows - 2500) <= 250


def test_mirror_portfolios(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """WITH held AS (SELECT *, count(*) OVER (PARTITION BY ref_month, cnpj_fundo) AS size
                         FROM (SELECT DISTINCT ref_month, cnpj_fundo, cd_ativo FROM fund_positions
                               WHERE cd_ativo IS NOT NULL) QUALIFY size >= 5)
           SELECT ref_month, a.cnpj_fundo, b.cnpj_fundo, count(*) AS shared, shared / (a.size + b.size - shared)
           FROM held a JOIN held b USING (ref_month, cd_ativo) WHERE a.cnpj_fundo < b.cnpj_fundo
           GROUP BY ref_month, a.cnpj_fundo, b.cnpj_fundo, a.size, b.size HAVING shared * 9 >= (a.size + b.size) * 4"""
    )
    true_pairs = set(exact.fetchall())
    actual = collect_rows(analytics.approx_mirror_portfolios(spark, data_dir))
    false_negatives = true_pairs - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= true_pairs
    assert len(false_negatives) <= math.ceil(0.01 * len(true_pairs)) and all(
        pair[-1] < 1 for pair in false_negatives
    )


def test_mirror_portfolios_with_duplicates_and_skewed_buckets(spark):
    rng = random.Random(5)
    holdings = {f"copy{i:02d}": set(range(10)) for i in range(25)}
    holdings |= {f"near{i:02d}": set(range(10)) | {100 + i % 6} for i in range(20)}
    holdings |= {f"other{i:02d}": set(rng.sample(range(40), 8)) for i in range(20)}
    holdings |= {"few1": {1, 2, 3, 4}, "few2": {1, 2, 3, 4}}
    rows = [
        (fund, str(instrument)) for fund in holdings for instrument in holdings[fund]
    ] * 2 + [("few1", None), (None, "1")]
    overlaps = [
        (a, b, len(holdings[a] & holdings[b]), len(holdings[a] | holdings[b]))
        for a, b in combinations(sorted(holdings), 2)
    ]
    expected = [
        (202212, a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if shared >= max(5, 0.8 * union)
    ]
    assert_same_rows(
        mirror_portfolios(
            make_positions_df(spark, "cnpj_fundo cd_ativo", rows), piece_size=3
        ),
        expected,
    )


def test_common_holdings_do_not_trigger_all_pairs_comparison(spark):
    # 20,000 funds (200 million pairs) with a Jaccard similarity of 10 / 14. Only two share an eleventh instrument.
    instrument_expr = (
        "CASE WHEN id % 12 < 10 THEN id % 12 WHEN id = 22 THEN 10 ELSE id END"
    )
    positions_df = spark.range(20_000 * 12).selectExpr(
        "202201 AS ref_month",
        "string(id div 12) AS cnpj_fundo",
        f"string({instrument_expr}) AS cd_ativo",
    )
    assert collect_rows(mirror_portfolios(positions_df)) == [
        (202201, "0", "1", 11, 11 / 13)
    ]


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    rng = random.Random(8)
    rows = [
        (f"f{fund}", str(instrument))
        for fund in range(150)
        for instrument in rng.sample(range(16), rng.randint(8, 15))
    ]
    positions_df = make_positions_df(spark, "cnpj_fundo cd_ativo", rows)
    unsplit_pairs = collect_rows(mirror_portfolios(positions_df))
    assert len(unsplit_pairs) > 500
    assert_same_rows(mirror_portfolios(positions_df, piece_size=1), unsplit_pairs)


def test_lsh_params_scale_with_portfolio_count_and_bound_false_negative_rate():
    lsh_params = [
        choose_lsh_params(num_portfolios, 0.8, 0.002)
        for num_portfolios in (0, 10**4, 10**7, 10**10)
    ]
    assert lsh_params == sorted(lsh_params) and lsh_params[0] < lsh_params[-1]
    assert all(
        (1 - 0.8**hashes_per_band) ** num_bands <= 0.002
        for num_bands, hashes_per_band in lsh_params
    )


def test_nearest_funds(spark, data_dir):
    mixes = compute_exact_mixes(data_dir)
    peers_by_fund = (
        analytics.approx_nearest_funds(spark, data_dir)
        .toPandas()
        .sort_values("place")
        .groupby("cnpj_fundo")
    )
    assert set(peers_by_fund.groups) == set(mixes.index)
    vectors = mixes.to_numpy()
    for fund, peers in peers_by_fund:
        distances = np.linalg.norm(vectors - mixes.loc[fund].to_numpy(), axis=1)
        assert (
            list(peers["place"]) == [1, 2, 3, 4, 5]
            and len(set(peers["other_fund"]) - {fund}) == 5
        )
        assert peers["distance"].is_monotonic_increasing
        assert np.allclose(
            peers["distance"],
            distances[mixes.index.get_indexer(peers["other_fund"])],
            atol=1e-7,
        )
        assert (
            peers["distance"] <= 1.15 * np.sort(distances)[1:6] + 0.005 + 1e-7
        ).all()


def test_nearest_funds_are_within_error_bound_with_many_tree_leaves(spark):
    values = np.random.default_rng(5).integers(1, 1000, (8000, 10))
    rows = [
        (str(fund), f"type {asset_type}", int(value))
        for (fund, asset_type), value in np.ndenumerate(values)
    ]
    result_pdf = nearest_funds(
        make_positions_df(spark, "cnpj_fundo tp_ativo vl_merc_pos_final", rows)
    ).toPandas()
    distances = result_pdf.astype({"cnpj_fundo": int}).pivot(
        index="cnpj_fundo", columns="place", values="distance"
    )
    mixes = values / values.sum(axis=1, keepdims=True)
    exact = np.array(
        [np.sort(np.linalg.norm(mixes - mix, axis=1))[1:6] for mix in mixes]
    )
    assert (distances.to_numpy() > 1.15 * exact + 0.005 + 1e-7).any(axis=1).sum() == 0
