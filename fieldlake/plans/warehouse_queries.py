"""Read-only queries over the warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import DEFAULT_TODAY, lookback_start, month_on_or_after
from fieldlake.functions.expressions import alias_columns, quote_identifier
from fieldlake.functions.text import empty_to_null, to_double, to_integer
from fieldlake.operators.projection import union_all
from fieldlake.plans.change_alerts import ALERTS_TABLE
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import create_empty_df, stage

# Reconciles the alerts table against the provider's monthly totals table.
_RECONCILIATION_SQL = r"""
WITH cells AS (
    SELECT 1 AS stored, array(territory_id, year_detec, month_detec, NULL) AS cells FROM {alerts}
    UNION ALL
    SELECT 0, array(territory_id, year, month, total_alerts) FROM {totals}
), numbers AS (
    SELECT stored, transform(cells, cell -> if(cell RLIKE :number, bigint(cell), NULL)) AS numbers
    FROM cells
), months AS (
    SELECT numbers[0] AS territory_id, numbers[1] AS alert_year, numbers[2] AS alert_month,
        sum(stored) AS stored_alerts, sum(cast(numbers[3] AS decimal(28))) AS reported
    FROM numbers
    GROUP BY ALL
)
SELECT territory_id, alert_year, alert_month, stored_alerts,
    try_cast(reported AS bigint) AS reported_alerts,
    CASE
        WHEN reported IS NULL THEN 'unreported'
        WHEN stored_alerts < reported THEN 'short'
        WHEN stored_alerts = reported THEN 'equal'
        ELSE 'over'
    END AS status
FROM months
WHERE territory_id IS NOT NULL AND alert_year IS NOT NULL AND alert_month IS NOT NULL
"""


def open_warehouse(
    spark: SparkSession,
    destination: str | None,
    source: Source | None = None,
    named_in: str | None = None,
) -> SparkSession:
    """Return a session with a snapshot of each warehouse table as a view of the same name.

    The session inherits the config of ``spark`` but has its own views. Like the warehouse, it is
    case-sensitive. If ``named_in`` is set, only tables whose name occurs in that text get a view.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", True)
    warehouse = Run(
        session, "warehouse_query", Landing.of(spark, source), destination
    ).warehouse
    referenced_tables = None
    if named_in is not None:
        escaped_name = F.replace("table_name", F.lit("`"), F.lit("``"))
        table_names = warehouse.tables().select("table_name")
        referenced_tables = stage(
            table_names.filter(F.contains(F.lit(named_in), escaped_name))
        )
    warehouse.create_views(referenced_tables)
    return session


def warehouse_query(
    spark: SparkSession, source: Source, destination: str | None = None, *, sql: str
) -> DataFrame:
    """Run a Spark SQL query with each table available by name, exposing ``_id`` and its columns."""
    return open_warehouse(spark, destination, source, named_in=sql).sql(sql)


def _select_as_strings(
    session: SparkSession, table: str, columns: Sequence[str]
) -> DataFrame:
    """Select view columns as strings. A missing table yields no rows; a missing column is null."""
    dfs = [create_empty_df(session, ", ".join(f"{name} string" for name in columns))]
    if session.catalog.tableExists(quote_identifier(table)):
        view = session.table(quote_identifier(table))
        dfs.append(
            view.select(
                *(view[name].cast("string") for name in columns if name in view.columns)
            )
        )
    return union_all(dfs)


def alert_totals_reconcile(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    table: str = ALERTS_TABLE,
) -> DataFrame:
    """Reconcile stored alert counts with the provider's reported totals, by territory and month.

    The status is ``short``, ``equal`` or ``over``, or ``unreported`` if there is no total. Only
    values of up to 18 digits are parsed as numbers. Rows missing a territory, year or month are
    dropped.
    """
    totals_table = f"{table}__metadata"
    session = open_warehouse(
        spark, destination, source, named_in=quote_identifier(totals_table)
    )
    reconciled = session.sql(
        _RECONCILIATION_SQL,
        args={"number": r"\A[0-9]{1,18}\z"},
        alerts=_select_as_strings(
            session, table, ["territory_id", "year_detec", "month_detec"]
        ),
        totals=_select_as_strings(
            session, totals_table, ["territory_id", "year", "month", "total_alerts"]
        ),
    )
    return stage(reconciled, session=spark)


def alert_month_report(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = None,
) -> DataFrame:
    """Aggregate stored alert counts and hectares by table, detection month and alert type.

    Covers all months through the month of ``today``, or only the lookback window if one is given;
    a lookback of 0 covers just that month. Loaded alerts are partitioned by month, so other months
    are pruned.
    """
    start_date = lookback_start(today, lookback_months)
    cells = F.col("cells")
    warehouse = Run(spark, "alert_month_report", source, destination).warehouse
    year = F.col("alert_year")
    month = F.col("alert_month")
    return (
        warehouse.rows(months=(start_date, today))
        .filter(cells["alert_id"] != "")
        .select(
            "table_name",
            *alias_columns(
                alert_year=to_integer(cells["year_detec"], "int"),
                alert_month=to_integer(cells["month_detec"], "int"),
                alert_type=empty_to_null(cells["alert_type"]),
                hectares=to_double(cells["area_alert_ha"]),
            ),
        )
        .filter(month.between(1, 12) & month_on_or_after(year, month, start_date))
        .filter(~month_on_or_after(year, month - 1, today))
        .groupBy("table_name", "alert_year", "alert_month", "alert_type")
        .agg(*alias_columns(alerts=F.count("*"), hectares=F.sum("hectares")))
    )
