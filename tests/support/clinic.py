"""A synthetic medical claims dataset, small enough to compute every report by hand."""

from datetime import date
from pathlib import Path

from rxmill.sources import tables
from tests.support.tables import make_records, write_table

JAN, FEB, MAR = (date(2024, month, 9) for month in (1, 2, 3))

DRUGS = make_records(
    "drug_code drug_name active_flag",
    ("A1", "Alder", 1),
    ("A2", "Alder", 1),
    ("B", "Birch", 1),
    ("C", "Cedar", 0),
)
DIAGNOSES = make_records(
    "icd_code disease_name oncology_flag", ("T", "Tumour", 1), ("F", "Flu", 0)
)
CLAIMS = make_records(
    "claim_id claim_date patient_id hospital_id drug_code icd_code quantity price payment_status",
    # Revenue claims: an exact duplicate, a paid resubmission, an unknown diagnosis, a null price.
    ("1", JAN, "ana", "north", "A1", "T", 2, 100, "PAID"),
    ("1", JAN, "ana", "north", "A1", "T", 2, 100, "PAID"),
    ("2", FEB, "ben", "south", "A2", "F", 1, 900, "REJECTED"),
    ("2", MAR, "ben", "south", "A2", "F", 1, 300, "PAID"),
    ("3", MAR, "ana", "south", "B", "?", 4, 25, "PAID"),
    ("4", MAR, "cy", "north", "B", "T", 1, None, "PAID"),
    # Non-revenue claims: rejected after payment, a null status, an inactive drug, three typos.
    ("5", JAN, "cy", "north", "A1", "T", 1, 70, "PAID"),
    ("5", FEB, "cy", "north", "A1", "T", 1, 70, "REJECTED"),
    ("6", JAN, "cy", "north", "A1", "T", 1, 11, None),
    ("7", JAN, "cy", "north", "C", "T", 3, 20, "PAID"),
    ("8", JAN, "cy", "north", "?", "T", 1, 7, "PAID"),
    ("9", JAN, "cy", "north", " b", "T", 1, 8, "PAID"),
    ("10", JAN, "cy", "north", "B", "T", 1, 9, "paid"),
    # Incomplete claims: a null quantity and a null claim date.
    ("1", MAR, "ana", "north", "A1", "T", None, 5, "REJECTED"),
    ("11", None, "cy", "north", "A1", "T", 1, 5, "PAID"),
)


def write_clinic_tables(data_dir: Path) -> None:
    """Write the raw claims table and the drug and ICD master tables."""
    write_table(data_dir, tables.RAW_CLAIMS, CLAIMS)
    write_table(data_dir, tables.DRUG_MASTER, DRUGS)
    write_table(data_dir, tables.ICD_MASTER, DIAGNOSES)
