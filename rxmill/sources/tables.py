"""Schemas and constraints for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce constraints. The landing jobs apply them, and
    `rxmill.operators.constraints` counts the rows that violate them.

    Attributes:
        columns: Spark type by column name, in schema order.
        key: Primary key columns.
        required: Columns that should never be null.
        max_lengths: Maximum length in characters per string column.
        defaults: Default SQL expression per column, used when a load omits that column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def columns_except(self, *excluded: str) -> list[str]:
        """Return the column names not in ``excluded``, in schema order."""
        return [name for name in self.columns if name not in excluded]

    def path(self, data_dir: str) -> str:
        """Return the path of the table's Parquet file or folder under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema.

        As in SQL, defaults apply only to missing columns and never replace explicit nulls.
        """
        input_columns = {name.lower() for name in df.columns}
        if unknown_columns := input_columns - set(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        exprs = {
            name: (
                F.col(name)
                if name in input_columns
                else F.expr(self.defaults.get(name, "NULL"))
            )
            for name in self.columns
        }
        return df.select(
            *(exprs[name].cast(self.columns[name]).alias(name) for name in exprs)
        )


RAW_CLAIMS = Table(
    "raw_claims",
    {
        "patient_id": "string",
        "claim_id": "string",
        "claim_date": "date",
        "drug_code": "string",
        "icd_code": "string",
        "quantity": "bigint",
        "price": "bigint",
        "doctor_id": "string",
        "hospital_id": "string",
        "payment_status": "string",
    },
    key=("claim_id",),
)

DRUG_MASTER = Table(
    "drug_master",
    {
        "drug_code": "string",
        "drug_name": "string",
        "ndc_code": "string",
        "active_flag": "int",
        "pdrp_flag": "int",
    },
    key=("drug_code",),
)

ICD_MASTER = Table(
    "icd_master",
    {"icd_code": "string", "disease_name": "string", "oncology_flag": "int"},
    key=("icd_code",),
)

RAW_CLAIMS_RX = Table(
    "raw_claims_rx",
    {
        "claim_id": "bigint",
        "patient_id": "bigint",
        "provider_id": "bigint",
        "payer_id": "bigint",
        "drug_ndc": "string",
        "fill_date": "date",
        "days_supply": "int",
        "quantity": "int",
        "cost": "decimal(18,2)",
        "service_code": "string",
        "created_at": "timestamp_ntz",
    },
    key=("claim_id",),
    required=("claim_id",),
    max_lengths={"drug_ndc": 20, "service_code": 20},
    defaults={"created_at": "localtimestamp()"},
)

DRUG_MDM = Table(
    "drug_mdm",
    {
        "drug_id": "bigint",
        "drug_name": "string",
        "brand_name": "string",
        "ndc_code": "string",
    },
    key=("drug_id",),
    required=("drug_id",),
    max_lengths={"drug_name": 100, "brand_name": 100, "ndc_code": 20},
)

PAYER_MDM = Table(
    "payer_mdm",
    {"payer_id": "bigint", "payer_name": "string", "payer_type": "string"},
    key=("payer_id",),
    required=("payer_id",),
    max_lengths={"payer_name": 100, "payer_type": 50},
)

PROVIDER_MDM = Table(
    "provider_mdm",
    {
        "provider_id": "bigint",
        "provider_name": "string",
        "specialty": "string",
        "state": "string",
    },
    key=("provider_id",),
    required=("provider_id",),
    max_lengths={"provider_name": 255, "specialty": 50, "state": 20},
)

GEOGRAPHY_MDM = Table(
    "geography_mdm",
    {"provider_id": "bigint", "state": "string", "region": "string"},
    key=("provider_id",),
    required=("provider_id",),
    max_lengths={"state": 50, "region": 50},
)

RAW_SALES = Table(
    "raw_sales",
    {
        "patient_id": "string",
        "drug_name": "string",
        "trx": "decimal(10,2)",
        "nrx": "decimal(10,2)",
        "cbnrx": "decimal(10,2)",
        "sales_value": "decimal(12,2)",
        "txn_date": "date",
        "npi": "string",
        "region": "string",
    },
    key=("patient_id", "txn_date", "drug_name"),
    required=("patient_id", "drug_name", "txn_date"),
    max_lengths={"patient_id": 50, "drug_name": 100, "npi": 20, "region": 50},
    defaults={"trx": "0", "nrx": "0", "cbnrx": "0", "sales_value": "0"},
)

# Typed schema of the patient and provider feed, with columns in source file order.
TREATMENTS = Table(
    "treatments",
    {
        "patient_id": "string",
        "age": "int",
        "gender": "string",
        "diagnosis_code": "string",
        "diagnosis_desc": "string",
        "treatment_start": "date",
        "drug_name": "string",
        "line_of_therapy": "string",
        "outcome": "string",
        "hcp_id": "string",
        "hcp_name": "string",
        "specialty": "string",
        "affiliation_hospital": "string",
        "location": "string",
        "no_of_patients": "int",
        "avg_lines_treated": "decimal(3,1)",
        "years_experience": "int",
    },
)

# Full history of feed records as raw strings, with their source file.
PATIENT_FEED = Table(
    "patient_feed",
    {
        **dict.fromkeys(TREATMENTS.columns, "string"),
        "file_name": "string",
        "delivered_on": "date",
    },
)

EMPLOYEE = Table(
    "employee",
    {"s_no": "bigint", "name": "string", "department_id": "bigint", "salary": "int"},
    key=("s_no",),
)

PUNCH_LOG = Table(
    "punch_log",
    {
        "id": "bigint",
        "employee_id": "bigint",
        "punch_time": "timestamp_ntz",
        "status": "string",
    },
)
