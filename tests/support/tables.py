"""Helpers for building small test tables. All values are synthetic."""

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxmill.sources import tables
from rxmill.sources.inline import inline_table
from rxmill.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# String edge cases: quotes, delimiters, line breaks, padding and special characters.
EDGE_CASE_STRINGS = [
    "plain",
    "",
    " ",
    " padded ",
    "tab\t",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\",
    '\\"',
    "\\N",
    "null",
    "#note",
    "two\nlines",
    "two\r\nlines",
    "old\rmac",
    "\n",
    'nul\x00"',
    "\ufeffmarked",
    "Côte",
    "～",
    "\U0001f600",
]

# Sentinel dates that some systems use for "unknown" and "never".
_BOUNDARY_DATES = [date(1, 1, 1), date(9999, 12, 31)]

Record = Mapping[str, object]


def make_records(column_names: str, *rows: Sequence) -> list[Record]:
    """Build records by pairing each row's values with the space-separated column names."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, table: Table, records: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    rows = ([record.get(name) for name in table.columns] for record in records)
    return inline_table(spark, rows, table.schema)


def write_records(path: Path, table: Table, records: Sequence[Record]) -> None:
    """Write records to a single Parquet file with the table's schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_table(
    data_dir: Path, table: Table, records: Sequence[Record], pieces: int = 1
) -> None:
    """Write records as a table under ``data_dir``, split round-robin across ``pieces`` files."""
    for file_index in range(pieces):
        path = Path(table.path(str(data_dir))) / f"{file_index}.parquet"
        write_records(path, table, records[file_index::pieces])


def write_feed_file(path: Path, records: Iterable[Record]) -> None:
    """Write records to a CSV feed file with a header and CRLF line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(tables.TREATMENTS.columns))
        writer.writeheader()
        writer.writerows(records)


def read_records(data_dir: str, table: Table) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table.path(data_dir)).to_pylist()


def _generate_records(
    rng: random.Random, count: int, filled: Sequence[str] = (), **choices
) -> list[dict]:
    """Sample records from ``choices``, injecting occasional nulls in columns not in ``filled``."""

    def sample_value(name: str) -> object:
        return (
            rng.choice(choices[name]) if name in filled or rng.random() > 0.07 else None
        )

    return [{name: sample_value(name) for name in choices} for _ in range(count)]


def _generate_keyed_records(
    rng: random.Random, key_column: str, ids: Sequence, **choices
) -> list[dict]:
    records = _generate_records(rng, len(ids), **choices)
    return [
        {key_column: value, **record}
        for value, record in zip(ids, records, strict=True)
    ]


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Add exact duplicates of random records and many duplicates of one record, then shuffle."""
    num_duplicates = len(records) // 10
    records = (
        records
        + rng.choices(records, k=num_duplicates)
        + [rng.choice(records)] * num_duplicates
    )
    rng.shuffle(records)
    return records


def _skew_choices(values: Iterable) -> list:
    """Return choices skewed so that the first value is sampled about a third of the time."""
    values = list(values)
    return values + values[:1] * (len(values) // 2)


def _make_dates(start_date: date, offsets: Iterable[int]) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in offsets]


def _to_decimals(*amounts: str) -> list[Decimal]:
    return [Decimal(amount) for amount in amounts]


def _generate_medical_claims(rng: random.Random) -> list[tuple[Table, list[dict]]]:
    drug_codes = [f"D{n}" for n in range(12)]
    icd_codes = [f"X{n}" for n in range(8)]
    claims = _generate_records(
        rng,
        700,
        patient_id=[*(f"P{n}" for n in range(12)), "", "é", "～", "\U0001f600"],
        claim_id=_skew_choices([*(f"C{n}" for n in range(200)), "", "c1", " C1"]),
        claim_date=_make_dates(date(2024, 1, 31), [0, 1, 29, 30, 151, 152, 200]) * 3
        + _BOUNDARY_DATES,
        drug_code=[*drug_codes, "d1", " D1", ""],
        icd_code=[*icd_codes, "x1"],
        quantity=[-1, 0, 1, 1, 2, 20, 21, 1000, 1001],
        price=[-5, 0, 1, 2, 3, 7, 10**12],
        doctor_id=["M1", "M2"],
        hospital_id=[f"H{n}" for n in range(8)],
        payment_status=["PAID"] * 5 + ["REJECTED"] * 2 + ["PENDING", "paid", "PAID "],
    )
    drugs = _generate_keyed_records(
        rng,
        "drug_code",
        drug_codes,
        drug_name=["Alfa", "Beta", "beta", "Gamma", "", None],
        ndc_code=["1", "2"],
        active_flag=[1] * 8 + [0, 2],
        pdrp_flag=[0, 1],
    )
    diagnoses = _generate_keyed_records(
        rng, "icd_code", icd_codes, disease_name=["A", "B"], oncology_flag=[0, 1, 7]
    )
    return [
        (tables.RAW_CLAIMS, _add_duplicates(rng, claims)),
        (tables.DRUG_MASTER, drugs),
        (tables.ICD_MASTER, diagnoses),
    ]


def _generate_pharmacy_claims(rng: random.Random) -> list[tuple[Table, list[dict]]]:
    packages = [
        ("Quelvatra", "00001-0001-01"),
        ("Quelvatra", "00001-0001-01"),
        ("Quelvatra", "00001-0001-02"),
        ("Dorzumel", "00002-0002-02"),
        ("Hexbriva", "00002-0002-02"),
        ("Hexbriva", "00003-0003-03"),
        ("quelvatra ", "00004-0004-04"),
        ("\U0001f600", "00005-0005-05"),
        ("～", "00006-0006-06"),
        ("", "00007-0007-07"),
        (None, "00008-0008-08"),
        ("Unclaimed", None),
    ]
    drugs = [
        {
            "drug_id": n,
            "drug_name": name,
            "brand_name": rng.choice(["A", "B", None]),
            "ndc_code": code,
        }
        for n, (name, code) in enumerate(packages)
    ]
    malformed_ndcs = [
        "1-1-1",
        " 00003-0003-03 ",
        "00002000202",
        "8-8-8",
        "1-1-1\n",
        "",
        "٣-3-3",
        "9" * 21,
    ]
    offsets = [
        0,
        1,
        2,
        28,
        29,
        30,
        57,
        58,
        89,
        90,
        91,
        179,
        180,
        365,
        366,
        395,
        740,
        820,
        910,
        1000,
    ]
    provider_ids = [*range(1, 40), -(2**63), 2**63 - 1]
    claims = _generate_records(
        rng,
        900,
        filled=["claim_id"],
        claim_id=_skew_choices([*range(400), -1, 2**63 - 1]),
        patient_id=_skew_choices([*range(90), -7, 2**63 - 1]),
        provider_id=_skew_choices(provider_ids),
        payer_id=range(8),
        drug_ndc=[code for _, code in packages] * 3 + malformed_ndcs,
        fill_date=_make_dates(date(2021, 12, 31), offsets),
        days_supply=[-30, 0, 1, 28, 29, 30, 30, 90, 144, 2000],
        quantity=[-1, 0, 1, 1, 1, 2, 30, 30, 2**31 - 1],
        cost=_to_decimals(
            "-10.00", "0.00", "0.01", "99.99", "100.00", "9999999999999999.99"
        ),
        service_code=["J1", "J2", " " * 21, "é" * 20, *EDGE_CASE_STRINGS],
        created_at=[
            datetime(2021, 12, 31, 23, 59, 59, 999999),
            datetime(2022, 1, 1),
            datetime(2022, 3, 13, 2, 30),
            datetime(2022, 3, 13, 3, 15),
            datetime(2024, 11, 3, 1, 30),
            datetime.min,
            datetime.max,
        ],
    )
    payer_types = ["Commercial", "Medicare", "Medicaid", "medicare", "Cash", None]
    payers = [
        {"payer_id": n, "payer_type": payer_type}
        for n, payer_type in enumerate(payer_types)
    ]
    states = ["North", "north ", "South", ""]
    provider_names = [
        "a",
        "b",
        "ab",
        "ba",
        " AB",
        "abc",
        "acb",
        "xyz",
        "xyé",
        "xyzw",
        " ",
        "n" * 256,
        "n" * 255,
    ]
    return [
        (tables.RAW_CLAIMS_RX, _add_duplicates(rng, claims)),
        (tables.DRUG_MDM, drugs),
        (tables.PAYER_MDM, payers),
        (
            tables.PROVIDER_MDM,
            _generate_keyed_records(
                rng,
                "provider_id",
                range(3, 60),
                provider_name=provider_names,
                specialty="XYx",
                state=states,
            ),
        ),
        (
            tables.GEOGRAPHY_MDM,
            _generate_keyed_records(
                rng, "provider_id", range(-2, 34), state=states, region="EW"
            ),
        ),
    ]


def _generate_sales(rng: random.Random) -> list[tuple[Table, list[dict]]]:
    rx_counts = _to_decimals("-1.00", "0.00", "0.50", "1.00", "1.00", "2.00")
    sales_values = _to_decimals("-10.00", "0.00", "10.00", "10.00", "20.00") * 20
    txn_dates = _make_dates(
        date(2022, 12, 31), [0, 1, 32, 60, 91, 160, 200, 365, 366, 640, 700]
    )
    sales = _generate_records(
        rng,
        900,
        patient_id=_skew_choices(
            ["p1", "P1", " p1", "p2", "p3", "", "p" * 50, "p" * 51]
        ),
        drug_name=_skew_choices(
            [
                "Quelvatra",
                " quelvatra ",
                "OMBRIXEL",
                "Ombrixel\t",
                "é",
                "É",
                "",
                "d" * 101,
            ]
        ),
        trx=rx_counts * 20 + _to_decimals("99999999.99"),
        nrx=rx_counts,
        cbnrx=rx_counts,
        sales_value=sales_values
        + _to_decimals("70.00", "200.00", "-5000.00", "9999999999.99"),
        txn_date=txn_dates * 3 + _BOUNDARY_DATES,
        npi=_skew_choices(
            ["n1", "N1 ", "", "～", "\U0001f600", "9" * 21, *map(str, range(30))]
        ),
        region=["Côte", "CÔTE ", "Delta", ""] * 15 + ["Outpost", "r" * 51],
    )
    constant_sale = {
        "drug_name": "Flat",
        "sales_value": Decimal("0.10"),
        "region": "Ten rows",
    }
    null_value_sale = {"drug_name": "Free", "region": "Nine rows"}
    single_sale = {"drug_name": "Lone", "sales_value": Decimal("5.00")}
    # The mean is 0 and the standard deviation is 1/3, so the extremes have z-scores of exactly +/-3.
    boundary_sales = [
        {"drug_name": "Edge", "sales_value": Decimal(value)}
        for value in [1, -1] + [0] * 17
    ]
    edge_cases = (
        [constant_sale] * 10 + [null_value_sale] * 9 + [single_sale] + boundary_sales
    )
    return [(tables.RAW_SALES, _add_duplicates(rng, sales) + edge_cases)]


def _generate_feed(rng: random.Random) -> list[tuple[Table, list[dict]]]:
    valid_integers = [
        "7",
        " 7 ",
        "+7",
        "-0",
        "007",
        "",
        "  ",
        "2147483647",
        "-2147483648",
    ]
    valid_values = {
        "age": valid_integers,
        "no_of_patients": valid_integers,
        "years_experience": valid_integers,
        "avg_lines_treated": [
            "2",
            "2.45",
            "-2.45",
            " 99.94 ",
            ".5",
            "2.",
            "+0.04999999999999999999",
            "",
        ],
        "treatment_start": [
            "2024-02-29",
            " 2/9/2024",
            "02/09/2024",
            "9-fEB-2024",
            "1582-10-10",
            "",
        ],
    }
    invalid_integers = [
        "64.5",
        "1,204",
        "2147483648",
        "1e3",
        "7\t",
        "7\n",
        "٣",
        "-",
        "- 7",
        "7L",
    ]
    invalid_dates = [
        "2023-02-29",
        "31/12/2023",
        "2024-2-9",
        "9-February-2024",
        "2/9/24",
        "0000-01-01",
    ]
    invalid_values = {
        "age": invalid_integers,
        "no_of_patients": invalid_integers,
        "years_experience": invalid_integers,
        "avg_lines_treated": ["99.95", "2,5", "1e1", ".", "NaN", "9" * 50],
        "treatment_start": [*invalid_dates, "2024-02-09 10:00", "45321", "9-Foo-2024"],
    }
    text_choices = dict.fromkeys(tables.TREATMENTS.columns, EDGE_CASE_STRINGS) | {
        "patient_id": _skew_choices(
            ["F1", "f1 ", "", *(f"F{n}" for n in range(2, 20))]
        ),
        "line_of_therapy": ["1L", "1L", "2L", " 1l", ""],
        "drug_name": ["Alfa", "alfa ", ""],
        "outcome": ["Better", "Worse"],
        "hcp_id": _skew_choices(["H1", "h1", "H2", "H3", "H4", "H5", ""]),
        "hcp_name": ["～", "\U0001f600"],
        "specialty": ["S", ""],
        "affiliation_hospital": ['Ward "A", east'],
        "location": ["L"],
    }
    records = []
    for delivered_on, include_invalid, file_names in (
        (date(2023, 12, 31), False, ["a.csv", "only once.csv"]),
        (date(2024, 1, 1), True, ["a.csv", "A.csv", "_50%+[é]*{1}=a:b/c.csv"]),
        (date(2024, 3, 10), False, ["a.csv", " 007", ""]),
        (date(2024, 6, 1), True, ["a.csv", ".hidden"]),
    ):
        typed_choices = {
            name: valid * 9 + invalid_values[name] * include_invalid
            for name, valid in valid_values.items()
        }
        metadata_choices = {"file_name": file_names, "delivered_on": [delivered_on]}
        records += _generate_records(
            rng,
            90,
            filled=list(metadata_choices),
            **text_choices | typed_choices | metadata_choices,
        )
        unchanged = {"patient_id": "Same", "line_of_therapy": "1L"}
        records += [
            {"file_name": "a.csv", "delivered_on": delivered_on} | row
            for row in ({}, unchanged)
        ]
    return [(tables.PATIENT_FEED, _add_duplicates(rng, records))]


def _generate_workforce(rng: random.Random) -> list[tuple[Table, list[dict]]]:
    employees = _generate_keyed_records(
        rng,
        "s_no",
        range(1, 150),
        name=[
            "level",
            "Level",
            "",
            " a",
            "a a",
            "été",
            "ée",
            "\U0001f600x\U0001f600",
            "Bo",
        ],
        department_id=_skew_choices(range(45)),
        salary=[-100, 0, 1, 100, 100, 1500, 1999, 2**31 - 1, None],
    )
    # The timestamps span the start of US daylight saving time.
    times = [datetime(2024, 3, 9) + timedelta(minutes=30 * step) for step in range(150)]
    punches = _generate_keyed_records(
        rng,
        "id",
        range(600),
        employee_id=_skew_choices(range(40)),
        punch_time=[*times, times[24] - timedelta(microseconds=1)]
        + [datetime(2024, 3, 16)] * 20,
        status=["IN", "OUT"] * 5 + ["in", " OUT", "DENIED"],
    )
    return [
        (tables.EMPLOYEE, employees),
        (tables.PUNCH_LOG, _add_duplicates(rng, punches)),
    ]


def generate_edge_case_tables(seed: int = 0) -> list[tuple[Table, list[dict]]]:
    """Generate all input tables with many ties, nulls, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)
    generators = (
        _generate_medical_claims,
        _generate_pharmacy_claims,
        _generate_sales,
        _generate_feed,
        _generate_workforce,
    )
    return [table for generate in generators for table in generate(rng)]
