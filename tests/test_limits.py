"""Tests that limit checks are exact, even when a threshold falls on a fraction of a cent."""

from fundmix.analytics.exposure import issuer_concentration, limit_breaches
from fundmix.audits.filings import net_asset_reconciliation
from tests.builders import make_input_df, make_positions_df
from tests.compare import assert_same_rows, collect_rows


def test_reconciliation_tolerance_is_exactly_one_percent(spark):
    positions_df = make_positions_df(
        spark, "cnpj_fundo vl_merc_pos_final", [("on", "101.00"), ("beyond", "100.99")]
    )
    net_assets_df = make_input_df(
        spark,
        "fund_net_assets",
        "cnpj_fundo vl_patrim_liq",
        [("on", "100.00"), ("beyond", "99.99")],
    )
    result_df = net_asset_reconciliation(positions_df, net_assets_df).select(
        "cnpj_fundo", "status"
    )
    assert_same_rows(result_df, [("on", "matched"), ("beyond", "mismatched")])


def test_issuer_concentration_flags_only_exposure_strictly_above_limit(spark):
    positions_df = make_positions_df(
        spark,
        "cnpj_fundo cnpj_emissor vl_merc_pos_final",
        [("on", "i", 20), ("beyond", "i", 20)],
    )
    net_assets_df = make_input_df(
        spark,
        "fund_net_assets",
        "cnpj_fundo vl_patrim_liq",
        [("on", "100.00"), ("beyond", "99.99")],
    )
    assert collect_rows(
        issuer_concentration(positions_df, net_assets_df).select("cnpj_fundo")
    ) == [("beyond",)]


def test_limit_breaches_use_strict_comparison_and_count_consecutive_calendar_months(
    spark,
):
    # Asset type X is always worth 50.00 and must be exactly half the portfolio; this is the remaining value per month.
    remainder = {202111: "50.00", 202112: "49.99", 202201: "50.01", 202203: "49.99"}
    rows = [
        ("A", month, label, value)
        for month in remainder
        for label, value in [("X", 50), (None, remainder[month])]
    ]
    result_df = limit_breaches(
        make_positions_df(
            spark, "cnpj_fundo ref_month tp_ativo vl_merc_pos_final", rows
        ),
        make_input_df(spark, "fund_registry", "cnpj_fundo classe", [("A", "c")]),
        make_input_df(
            spark,
            "class_limits",
            "limit_id classe tp_ativo min_share max_share",
            [(1, "c", "X", "0.5", "0.5")],
        ),
    )
    expected = [(202112, "above", 1), (202201, "below", 2), (202203, "above", 1)]
    assert_same_rows(result_df.select("ref_month", "side", "months_running"), expected)
