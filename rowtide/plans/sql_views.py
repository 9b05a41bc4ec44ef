"""Running a user's SQL over current source tables.

The change log is presented as temporary views: one per source table
(current typed rows), plus the preferred name, address and identifier views,
and SQL functions that decode raw epoch values the way the typed views do.
Any SQL a user writes over these views is planned by Catalyst like any other
query, so filters and projections still reach the log scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import preferred as pref
from rowtide.plans import clinical
from rowtide.plans.patient_flat import current_table, typed_identifiers

# SQL functions registered for queries: epoch days to a date, epoch
# milliseconds to a timestamp. Named apart from the built-in to_date/to_timestamp.
SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION epoch_days_to_date(days BIGINT) RETURNS DATE "
    "RETURN date_from_unix_date(CAST(days AS INT))",
    "CREATE OR REPLACE TEMPORARY FUNCTION epoch_millis_to_timestamp(ms BIGINT) RETURNS TIMESTAMP "
    "RETURN timestamp_millis(ms)",
]

DEFAULT_TABLES = ["person", "patient", "person_name", "person_address", "patient_identifier",
                  "patient_identifier_type"]

# The default report: patients in care by gender and decade of birth.
PATIENTS_BY_DECADE = """
WITH alive_or_dead AS (
    SELECT gender, year(birthdate) DIV 10 * 10 AS decade, dead
    FROM person
    WHERE NOT voided AND person_id IN (SELECT patient_id FROM patient WHERE NOT voided)
)
SELECT gender, CAST(decade AS INT) AS birth_decade, count(*) AS patients, count_if(dead) AS dead
FROM alive_or_dead
GROUP BY gender, decade
"""


def register_change_views(spark: SparkSession, raw: DataFrame,
                          tables: Sequence[str] = DEFAULT_TABLES,
                          server: str = clinical.DEFAULT_SERVER,
                          db: str = clinical.DEFAULT_DB) -> None:
    """Register current-table views, preferred views and decoding functions."""
    current = {t: current_table(raw, t, server, db) for t in tables}
    for name, df in current.items():
        df.createOrReplaceTempView(name)
    if "person_name" in current:
        pref.preferred_name(current["person_name"]).createOrReplaceTempView("preferred_name")
    if "person_address" in current:
        pref.preferred_address(current["person_address"]).createOrReplaceTempView("preferred_address")
    if "patient_identifier" in current and "patient_identifier_type" in current:
        typed = typed_identifiers(current["patient_identifier"], current["patient_identifier_type"])
        pref.preferred_identifier(typed).createOrReplaceTempView("preferred_identifier")
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)


def sql_over_changes(spark: SparkSession, raw: DataFrame, query: str,
                     tables: Sequence[str] = DEFAULT_TABLES) -> DataFrame:
    """Run ``query`` over views of the change log's current state."""
    register_change_views(spark, raw, tables)
    return spark.sql(query)
