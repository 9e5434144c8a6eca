"""Generate small synthetic input tables with a high rate of edge cases.

Values are sampled from short lists, so ties, zero totals, duplicate rows and boundary amounts all
occur naturally. Some of the files are deliberately corrupted.
"""

import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import write_table, zipped

MONTHS = [
    202011,
    202110,
    202111,
    202112,
    202201,
    202202,
    202204,
    202210,
    202211,
    202212,
    202301,
    202302,
]

# The last two IDs sort differently in code point order and in UTF-16 order.
FUNDS = [f"{n:02d}.000.000/0001-{n % 7:02d}" for n in range(34)]
FUNDS += [
    "01000000000101",
    "01.000.000/0001-01 ",
    "",
    " ",
    "x",
    "X",
    "Ａ",
    "\U0001f600",
]
NAMES = [
    "Alfa",
    "alfa",
    "Alfa ",
    "",
    "Sem denominacao social NaN",
    "Ômega",
    "Ａ",
    "\U0001f600",
    None,
]
COMMON_TYPES = ["Ações", "CDB/RDB", "Caixa", "Ouro", None]
EDGE_CASE_TYPES = [
    "Ac\u0327o\u0303es",
    "AÇÕES",
    "Ações ",
    "acoes_2",
    "CDB:RDB",
    "",
    " ",
    "外国株",
    "Ａ",
    "\U0001f600",
]
EDGE_CASE_TYPES += [
    "ID_CNPJ",
    "denom_social",
    "ref_month",
    "row_no",
    "share",
    "at",
    "null",
    "nome_ativo",
    "write_id",
]
EDGE_CASE_TYPES += [
    "S.A. (x)",
    "a`b",
    'a"b;c',
    "it's",
    "a\\b",
    "a\nb",
    "1ª ½",
    "(untyped)",
    "(missing)",
    "(unresolved)",
]
EDGE_CASE_TYPES += ["long " * 14 + "one", "long " * 14 + "two"]
VALUES = [None, 0, 1, -1, 2, -2, 5, 5, -5, 10, 10, 20, 100, "0.01"]
DESCRIPTIONS = [
    None,
    "ON ALFA",
    "PN BETA",
    "CDB GAMA",
    " ",
    'a "b",\r\nc\\',
    "x " * 60 + "y",
    "x " * 60 + "z",
]
CLASSES = ["Renda Fixa", "Multimercado", "(unknown)", None]

# Offsets at and near the session and matching window boundaries, and at the daylight saving transition of
# 13 March 2022, when clocks in New York skipped an hour.
HOUR_OFFSETS = [0, 0, 3, 6, 12, 18, 72, 78, 144, 216, 240, 290, 291, 1500]

FIELDS = [
    "Ações",
    " padded ",
    "a;b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "007",
    "a,b",
    "\x85",
]
NULL_TOKENS = ["", "NA", "#N/A N/A", "null", "NaN", "None"]
VALID_AMOUNTS = ["1", "-1", "2.5", "-2.50", "0", "007", "10.00", "-0"]
INVALID_AMOUNTS = ["1,5", "1.234", " 1", "1e3", "+1", "1.", "1\n", "9" * 19]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    tables = {
        "fund_positions": _generate_positions(rng),
        "amended_filings": _generate_filings(rng),
        "fund_net_assets": _generate_net_assets(rng),
        "fund_registry": _generate_registry(rng),
        "class_limits": _generate_limits(rng),
        "block_files": _generate_file_rows(rng, _generate_loose_files(rng)),
        "monthly_archives": _generate_file_rows(rng, _generate_archives(rng)),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(data_dir, table, rows[part::2])


def _random_received_at(rng: random.Random, month: int) -> datetime:
    next_month_start = datetime(
        month // 100 + month % 100 // 12, month % 100 % 12 + 1, 1
    )
    return next_month_start + timedelta(
        hours=rng.choice(HOUR_OFFSETS), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_asset_type(rng: random.Random) -> str | None:
    return rng.choice(EDGE_CASE_TYPES if rng.random() < 0.2 else COMMON_TYPES)


def _generate_positions(rng: random.Random) -> list[dict]:
    rows = []
    for fund in [*FUNDS, None]:
        names = rng.sample(NAMES, rng.choice([1, 1, 2, 3]))
        for month in rng.sample(MONTHS, rng.choice([1, 1, 4, 9, 12])):
            for _ in range(rng.choice([1, 2, 2, 3, 9])):
                row = {
                    "cnpj_fundo": fund,
                    "denom_social": rng.choice(names),
                    "tp_ativo": _random_asset_type(rng),
                    "vl_merc_pos_final": rng.choice(VALUES),
                    "ref_month": month,
                    "block_no": rng.choice([1, 2, 6, 6, 8]),
                    "cd_ativo": rng.choice(
                        [None, "", "A", "A", "B", "C", "D", "E", "F"]
                    ),
                    "ds_ativo": rng.choice(DESCRIPTIONS),
                    "qt_pos_final": rng.choice([None, 0, 1, 1, -1, 3, "0.0007"]),
                    "cnpj_emissor": rng.choice([None, *"abcdefghijklmn"]),
                    "cnpj_fundo_cota": rng.choice(
                        [None, None, None, fund, "never files", *rng.sample(FUNDS, 3)]
                    ),
                }
                rows += [
                    row | {"received_at": _random_received_at(rng, month)}
                    for _ in range(rng.choice([1] * 8 + [2, 3]))
                ]
    fixed_portfolios = {
        "hedged": [("Ações", 5), ("Ouro", -5), ("Caixa", 0)],
        "neutral": [("only undefined", 5), ("only undefined", -5)],
        "untyped": [(None, 8)],
        "huge": [("Ações", "9" * 18 + ".99")] * 3 + [("Ouro", "0.01")],
    }
    for fund, holdings in fixed_portfolios.items():
        rows += [
            {"cnpj_fundo": fund, "tp_ativo": asset_type, "vl_merc_pos_final": value}
            for asset_type, value in holdings
        ]
    return [*rows, {"cnpj_fundo": None, "ref_month": 202304, "tp_ativo": "of no fund"}]


def _generate_filings(rng: random.Random) -> list[dict]:
    def generate_holding() -> dict | None:
        value = rng.choice(VALUES)
        amount = None if value is None else Decimal(value)
        holding = {
            "block_no": 4,
            "tp_ativo": _random_asset_type(rng),
            "cd_ativo": "A",
            "vl_merc_pos_final": amount,
        }
        return rng.choice([holding, holding, holding, None, {}])

    rows = []
    for filing_id in rng.sample(range(1000), 120):
        month = rng.choice([*MONTHS[6:], 202305])
        row = {
            "filing_id": filing_id,
            "cnpj_fundo": rng.choice([None, *FUNDS[:8], *FUNDS[-5:]]),
            "ref_month": month,
            "received_at": datetime(2023, 6, rng.choice([1, 2])),
            "holdings": rng.choice(
                [
                    None,
                    [],
                    *(
                        [generate_holding() for _ in range(size)]
                        for size in (1, 2, 3, 6)
                    ),
                ]
            ),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_net_assets(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        month = rng.choice(MONTHS)
        row = {
            "cnpj_fundo": rng.choice([None, *FUNDS]),
            "ref_month": month,
            "vl_patrim_liq": rng.choice(
                [*VALUES, 25, 50, "99.00", "99.01", "101.01", "101.02"]
            ),
            "received_at": _random_received_at(rng, month),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_registry(rng: random.Random) -> list[dict]:
    effective_dates = [
        "2000-01-01",
        "2021-11-30",
        "2021-12-01",
        "2021-12-31",
        "2022-07-09",
        "2030-01-01",
    ]
    return [
        {
            "registry_id": registry_id,
            "cnpj_fundo": rng.choice([*FUNDS[3:], "never files"]),
            "denom_social": rng.choice(NAMES),
            "classe": rng.choice(CLASSES),
            "admin_id": rng.choice([1, 1, 1, 2, 3, None]),
            "situacao": rng.choice(["ATIVO", "ATIVO", "ENCERRADO", "ativo", None]),
            "valid_from": date.fromisoformat(rng.choice(effective_dates)),
        }
        for registry_id in rng.sample(range(1000), 110)
    ]


def _generate_limits(rng: random.Random) -> list[dict]:
    return [
        {
            "limit_id": limit_id,
            "classe": rng.choice(CLASSES[:3]),
            "tp_ativo": rng.choice(COMMON_TYPES[:4]),
            "min_share": rng.choice([None, 0, "0.5", 1]),
            "max_share": rng.choice([None, 0, "0.3333", "0.5", 1]),
        }
        for limit_id in range(14)
    ]


def _generate_csv(rng: random.Random, inject_errors: bool) -> bytes:
    """Generate a CSV with a random subset and order of columns; ``inject_errors`` allows malformed records."""
    values_by_column = {
        "CNPJ_FUNDO": ["001", "1", "2", "2 ", "3", "4", "5", "6", "NA"],
        "DENOM_SOCIAL": ["Alfa", 'Beta "B"; FI', *NULL_TOKENS],
        "TP_ATIVO": FIELDS[:5] + NULL_TOKENS[:2],
        "VL_MERC_POS_FINAL": VALID_AMOUNTS
        + NULL_TOKENS[:2]
        + (INVALID_AMOUNTS if inject_errors else []),
        "DS_ATIVO": FIELDS + NULL_TOKENS,
        "CD_SERIE": ["007", "-12", "NA"],
        "DT_VENC": ["2030-01-31", ""],
        "QT_POS_FINAL": ["1", "2.125"],
        "NEVER.FILLED": NULL_TOKENS,
    }
    header = rng.sample(list(values_by_column), rng.choice([5, 8, 9]))
    lines = [header]
    for _ in range(rng.choice([0, 1, 2, 5])):
        fields = [rng.choice(values_by_column[name]) for name in header]
        lines.append(
            rng.choice([fields] * 5 + [fields[:3], [], fields + [""] * inject_errors])
        )

    def format_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if set(field) & set(';"\r\n') or rng.random() < 0.1
            else field
        )

    line_ending = rng.choice(["\n", "\r\n"])
    return (
        line_ending.join(";".join(map(format_field, line)) for line in lines)
        + rng.choice(["", line_ending])
    ).encode("latin-1")


def _generate_delivery(rng: random.Random, month: int) -> dict[str, bytes]:
    """Generate one month's files. Deliveries after 2022 may have missing blocks and malformed records."""
    inject_errors = month > 202300
    names = [
        f"cda_fi_BLC_{block}_{month}.csv"
        for block in range(1, 9)
        if not inject_errors or rng.random() < 0.95
    ]
    unrelated_files = {
        f"cda_fi_BLC_9_{month}.csv": _generate_csv(rng, True),
        f"old_cda_fi_BLC_1_{month}.csv": _generate_csv(rng, True),
    }
    return (
        {name: _generate_csv(rng, inject_errors) for name in names}
        | unrelated_files
        | {f"readme_{month}.txt": b'not "a table'}
    )


def _generate_loose_files(rng: random.Random) -> dict[str, bytes]:
    deliveries = [
        (folder, month) for folder in "abc" for month in (202212, 202301, 202302)
    ] + [("d", 202211)]
    return {
        f"{folder}/{name}": data
        for folder, month in deliveries
        for name, data in _generate_delivery(rng, month).items()
    }


def _generate_archives(rng: random.Random) -> dict[str, bytes]:
    months = [*range(202201, 202213), 202301, 202302, 202303]
    other_month_files = {"cda_fi_BLC_1_199901.csv": _generate_csv(rng, True)}
    archives = {
        f"{folder}/cda_fi_{month}.zip": zipped(
            _generate_delivery(rng, month) | other_month_files
        )
        for folder in "ab"
        for month in months
    }
    archives["a/cda_fi_202302.zip"] = archives["a/cda_fi_202302.zip"][:-40]
    archives["c/cda_fi_202302.zip"] = zipped(
        _generate_delivery(rng, 202302), zipfile.ZIP_STORED
    ).replace(b"a table", b"a fable")
    archives["d/cda_fi_202302.zip"] = b""
    archives["e/cda_fi_202302.zip"] = zipped({})
    return archives


def _generate_file_rows(rng: random.Random, contents: dict[str, bytes]) -> list[dict]:
    return [
        {
            "file_path": path,
            "arrived_at": _random_received_at(rng, 202202),
            "file_bytes": content,
        }
        for path, content in contents.items()
    ]
