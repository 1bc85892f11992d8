"""Ad-hoc Spark SQL over the snapshot history, with named parameters and the report formulas.

The formulas are SQL UDFs, which Spark inlines and compiles with the rest of the statement. Spark
does not allow them directly in ORDER BY; sort by the alias of a selected column instead.
"""

from collections.abc import Mapping
from datetime import datetime
from importlib.resources import files
from typing import Any
from weakref import WeakSet

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.periods import to_utc
from tidemark.session import setting
from tidemark.sources.store import register_temp_view

# Bundled SQL statements, keyed by name. Each starts with a comment describing its parameters.
STATEMENTS: Mapping[str, str] = {
    file.name.removesuffix(".sql"): file.read_text()
    for file in sorted(
        (files(__name__) / "statements").iterdir(), key=lambda file: file.name
    )
}
# By default Spark substitutes values into the SQL text, where timestamps are rendered in the
# session time zone and can shift by an hour. This setting binds them in the query plan instead.
PARAMETER_BINDING_CONF = "spark.sql.legacy.parameterSubstitution.constantsOnly"

_sessions_with_formulas: WeakSet[SparkSession] = WeakSet()


def register_sql_functions(spark: SparkSession) -> None:
    """Register the functions in ``formulas.sql`` once per session."""
    if spark not in _sessions_with_formulas:
        for definition in (
            (files(__name__) / "formulas.sql").read_text().split(";\n")[:-1]
        ):
            spark.sql(definition)
        _sessions_with_formulas.add(spark)


def run_statement(
    snapshots_df: DataFrame, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement with ``snapshots_df`` registered as the ``token_balances`` view.

    The statement references ``parameters`` as ``:name``. They are bound as values and never parsed
    as SQL. A missing parameter or a timezone-naive datetime raises ``ValueError``.
    """
    spark = snapshots_df.sparkSession
    bind_values = {
        name: to_utc(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    register_sql_functions(spark)
    register_temp_view(snapshots_df)
    try:
        with setting(spark, PARAMETER_BINDING_CONF, "true"):
            return spark.sql(statement, bind_values)
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        name = error.getMessageParameters()["name"]
        raise ValueError(f"the statement needs the parameter {name}") from error
