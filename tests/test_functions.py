"""Tests for label normalization, column naming and month arithmetic."""

import unicodedata
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmix.functions.labels import (
    RESERVED_NAMES,
    column_names,
    fold,
    standardize_label,
)
from fundmix.functions.months import epoch_micros, shift_month
from tests.builders import make_positions_df
from tests.compare import collect_rows

NORMALIZED_LABELS = {
    "Ações": "acoes",
    "CDB/RDB": "cdb_rdb",
    "CDB／RDB": "cdb_rdb",
    "Cotas S.A. (exterior)": "cotas s.a. (exterior)",
    "Opções: compra": "opcoes_ compra",
    "1ª Série nº ½": "1a serie no 12",
    "Letra ﬁnanceira\n": "letra financeira\n",
    "Straße Ø×": "strae ",
    "外国株": "",
}


def test_normalizes_labels_as_strings_and_columns(spark):
    assert {label: fold(label) for label in NORMALIZED_LABELS} == NORMALIZED_LABELS
    labels_df = make_positions_df(
        spark,
        "tp_ativo",
        [(label,) for label in [*NORMALIZED_LABELS, None, *NORMALIZED_LABELS]],
    )
    assert dict(
        collect_rows(labels_df.select("tp_ativo", standardize_label("tp_ativo")))
    ) == NORMALIZED_LABELS | {None: None}


def test_standardize_label_handles_all_null_batch(spark):
    assert collect_rows(
        make_positions_df(spark, "tp_ativo", [(None,)]).select(
            standardize_label("tp_ativo")
        )
    ) == [(None,)]


@settings(database=None)
@given(st.text())
def test_label_normalization_is_idempotent_and_ignores_unicode_form(text):
    assert fold(text).isascii()
    assert fold(text) == fold(fold(text)) == fold(unicodedata.normalize("NFD", text))


@pytest.mark.parametrize(
    "labels, limit, names",
    [
        (["A/B", "A:B", "a_b_2", "a_b"], None, ["a_b", "a_b_2", "a_b_2_2", "a_b_3"]),
        (["ID_CNPJ", "外", "国"], None, ["id_cnpj_2", "_2", "_3"]),
        (["abcdefg", "abcdefh", "abcd_2"], 6, ["abcdef", "abcd_2", "abcd_3"]),
    ],
)
def test_colliding_column_names_get_first_available_suffix(labels, limit, names):
    assert column_names(labels, limit=limit) == names


@settings(database=None)
@given(st.lists(st.text("aA/:_2 ", max_size=7), max_size=30))
def test_column_names_are_unique_and_within_length_limit(labels):
    names = column_names(labels, limit=5)
    assert len({*names, *RESERVED_NAMES}) == len(labels) + len(RESERVED_NAMES)
    assert all(len(name) <= 5 for name in names)


def test_shift_month_crosses_year_boundaries(spark):
    shifted = [
        shift_month(F.lit(month), offset)
        for month, offset in [(202212, 1), (202201, -1), (202206, -18), (202201, 0)]
    ]
    assert tuple(spark.range(1).select(*shifted).first()) == (
        202301,
        202112,
        202012,
        202201,
    )


def test_epoch_micros_ignores_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2022, 3, 13, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23),
        datetime(9999, 12, 31),
    ]
    df = make_positions_df(
        spark, "received_at", [(timestamp,) for timestamp in timestamps]
    )
    expected = [
        ((timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1),)
        for timestamp in timestamps
    ]
    assert collect_rows(df.select(epoch_micros(F.col("received_at")))) == expected
