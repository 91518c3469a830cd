"""Schema definitions for all sales network tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

# The stored types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "int": (IntegralType,),
    "bigint": (IntegralType,),
    "decimal": (NumericType,),
    "string": (StringType, CharType, VarcharType),
    "date": (DateType, TimestampType, TimestampNTZType),
    "timestamp_ntz": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    ``split_by`` is the partition column used on write, and ``scan_key`` is the ID column used to range-partition
    parallel database reads.
    """

    name: str
    columns: dict[str, str]
    split_by: str | None = None
    scan_key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def check(self, schema: StructType) -> None:
        """Validate ``schema`` against the declared names (case-insensitive) and types. Extra columns are allowed."""
        actual_types = {field.name.lower(): field.dataType for field in schema}
        errors = []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif not _is_compatible_type(actual_types[name], dtype):
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {dtype}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, with their declared order, casing and types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


@dataclass(frozen=True, eq=False)
class MergedTable(Table):
    """A merge-on-read table: partial aggregates are appended, then merged into one row per ``keys`` value on read.

    ``merges`` holds the SQL aggregate expressions that compute the non-key columns.
    """

    keys: tuple[str, ...] = ()
    merges: tuple[str, ...] = ()

    def merge(self, df: DataFrame) -> DataFrame:
        return self.conform(df.groupBy(*self.keys).agg(*map(expr, self.merges)))


@dataclass(frozen=True, eq=False)
class VersionedTable(Table):
    """A table that stores multiple versions, distinguished by a status column."""

    @property
    def status(self) -> str:
        return self.split_by

    def to_plain(self, stored_df: DataFrame) -> DataFrame:
        """Rename the status column to ``status``, the name that operators expect."""
        return stored_df.withColumnRenamed(self.status, "status")

    def to_stored(self, plain_df: DataFrame) -> DataFrame:
        return plain_df.withColumnRenamed("status", self.status)


@dataclass(frozen=True, eq=False)
class Bridge(VersionedTable):
    """A versioned bridge table of (owner, child) pairs.

    Each bridge has its own stored column prefix. Operators use the plain names ``owner``, ``child``, the payload
    columns and ``status``, so the same operators work on every bridge.
    """

    label: str = ""
    payload: tuple[str, ...] = ()

    @property
    def plain_columns(self) -> tuple[str, ...]:
        return ("owner", "child", *self.payload, "status")

    def to_plain(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.toDF(*self.plain_columns)

    def to_stored(self, plain_df: DataFrame) -> DataFrame:
        return plain_df.selectExpr(
            *(f"{old} AS {new}" for old, new in zip(self.plain_columns, self.columns))
        )


def _is_compatible_type(actual: DataType, declared: str) -> bool:
    if isinstance(actual, DecimalType) and actual.scale == 0:
        actual = LongType()
    return actual.simpleString() == declared or isinstance(
        actual, _COMPATIBLE_TYPES.get(declared.partition("(")[0], ())
    )


def _make_bridge(label: str, name: str, prefix: str, **payload: str) -> Bridge:
    columns = {
        "clave": "bigint",
        "child": "bigint",
        **payload,
        "registro_activo": "int",
    }
    return Bridge(
        name,
        {f"{prefix}_{column}": dtype for column, dtype in columns.items()},
        split_by=f"{prefix}_registro_activo",
        scan_key=f"{prefix}_child",
        label=label,
        payload=tuple(payload),
    )


AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_PLACEMENT_COLUMNS = {
    "clave": "bigint",
    "upline": "bigint",
    "brk_sponsor": "bigint",
    "armadoini": "bigint",
    "armadofin": "bigint",
    "armadonum": "bigint",
    "armadodeep": "int",
}

MEMBERS = Table(
    "clientes",
    {
        **_PLACEMENT_COLUMNS,
        "nivelred": "int",
        "plan_nivpag1": "int",
        "plan_nivpag2": "int",
        "p_puntos": AMOUNT_TYPE,
        "g_puntos": AMOUNT_TYPE,
        "plan_pghasta7": AMOUNT_TYPE,
        "saldo": AMOUNT_TYPE,
        "sj_celula": "bigint",
        "sj_region": "int",
        "saldo_puntos": AMOUNT_TYPE,
        "baja": "int",
        "ingreso": "date",
        "periodo": "int",
    },
    scan_key="clave",
)

PERFORMANCE = VersionedTable(
    "app_performance",
    {
        **_PLACEMENT_COLUMNS,
        "nivel": "int",
        "nivel_ant": "int",
        "nivel_ant_2": "int",
        "vta_personal": AMOUNT_TYPE,
        "vta_grupal": AMOUNT_TYPE,
        "vta_descendencia": AMOUNT_TYPE,
        "saldo": AMOUNT_TYPE,
        "grupo": "bigint",
        "region": "int",
        "justcoins": AMOUNT_TYPE,
        "registro_activo": "int",
        "lideres_calificadas": "bigint",
        "incorporadas_activas": "bigint",
        "vta_incorporadas": TOTAL_TYPE,
    },
    split_by="registro_activo",
    scan_key="clave",
)

HISTORY = Table(
    "app_ventahistorica",
    {
        "grupo": "bigint",
        "clave": "bigint",
        "periodo": "int",
        "puntos": AMOUNT_TYPE,
        "registrado": "timestamp_ntz",
    },
    split_by="periodo",
    scan_key="clave",
)

LEDGER = Table(
    "comisiondetallenuevo",
    {
        "destino": "bigint",
        "fuente": "bigint",
        "periodo": "int",
        "codigo": "string",
        "importe": AMOUNT_TYPE,
        "registrado": "timestamp_ntz",
        "concepto": "string",
    },
    split_by="periodo",
    scan_key="fuente",
)

CALENDAR = Table(
    "calendario",
    {
        "period_start_date": "date",
        "period_end_date": "date",
        "periodo": "int",
        "period_week_count": "int",
        "period_process_gap": "int",
    },
)

FAMILY = _make_bridge("family", "app_cli_familia", "acf")
GROUPS = _make_bridge("groups", "app_cli_grupo", "acg")
RECRUITS = _make_bridge(
    "recruits", "app_cli_incorporadas", "aci", nivel_ant="int", upline="bigint"
)
DESCENDANTS = _make_bridge("descendants", "app_cli_desc", "acd", generation="int")

BRIDGES = (FAMILY, GROUPS, RECRUITS, DESCENDANTS)
TABLES = (MEMBERS, PERFORMANCE, HISTORY, LEDGER, CALENDAR, *BRIDGES)
