"""Restore plans: the statements that rebuild a catalog from its backup, as a table.

A plan row is ``(phase, object_type, object_name, statement, on_error)``.
Phases order the work: 10/11 catalog and its owner, 20 catalog grants,
30/31 schemas and owners, 40 schema grants, 50 tables (51 partition
recovery), 60 table grants, 70 table owners.  ``on_error`` says what a runner
does when a statement fails: ``stop``, ``retry`` or ``skip``.  Nothing here
runs a statement; the plan can be reviewed, diffed and executed by any
runner.  Only external tables are recreated; views are backed up but not
part of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metavault.functions.ddl import needs_partition_recovery, restore_statement
from metavault.functions.sqltext import dotted, qualified, quote_ident, quote_literal
from metavault.operators import filters
from metavault.operators.filters import KEY, NO_DEFINITION
from metavault.operators.restore_log import GROUP, latest_failures
from metavault.sources.snapshot import DEFAULT_FORMAT, write_snapshot

PLAN_COLUMNS = ["phase", "object_type", "object_name", "statement", "on_error"]


def _rows(df: DataFrame, phase: int, object_type: str, object_name: Column, statement: Column, on_error: str) -> DataFrame:
    return df.select(
        F.lit(phase).cast("int").alias("phase"),
        F.lit(object_type).alias("object_type"),
        object_name.alias("object_name"),
        statement.alias("statement"),
        F.lit(on_error).alias("on_error"),
    )


def _with_comment(statement: Column, comment: Column) -> Column:
    return F.when(comment.isNull(), statement).otherwise(F.concat(statement, F.lit(" COMMENT "), quote_literal(comment)))


def plan_namespaces(catalogs: DataFrame, schemata: DataFrame, catalog: str, target: str, managed_location: str) -> DataFrame:
    """Create the target catalog with its managed location and comment, then each user schema."""
    t = F.lit(target)
    cat = catalogs.where(F.col("catalog_name") == catalog).select("comment")
    create_catalog = F.concat(
        F.lit("CREATE CATALOG "), quote_ident(t), F.lit(" MANAGED LOCATION "), quote_literal(F.lit(managed_location))
    )
    phase10 = _rows(cat, 10, "CATALOG", t, _with_comment(create_catalog, F.col("comment")), "stop")
    schemas = filters.user_schemas(schemata.where(F.col("catalog_name") == catalog)).select("schema_name", "comment")
    create_schema = F.concat(F.lit("CREATE SCHEMA "), qualified(t, F.col("schema_name")))
    schema_name = dotted(t, F.col("schema_name"))
    phase30 = _rows(schemas, 30, "SCHEMA", schema_name, _with_comment(create_schema, F.col("comment")), "stop")
    return phase10.unionByName(phase30).distinct()


def planned_tables(enriched: DataFrame, catalog: str | None = None) -> DataFrame:
    """Restorable external tables with a real captured definition; one row per key."""
    rows = filters.restorable_tables(enriched)
    if catalog is not None:
        rows = rows.where(F.col("table_catalog") == catalog)
    ddl = F.col("ddl")
    return (
        rows.where(ddl.isNotNull() & (ddl != NO_DEFINITION))
        .groupBy(*KEY)
        .agg(F.min("ddl").alias("ddl"), F.min("table_owner").alias("table_owner"))
    )


def plan_tables(enriched: DataFrame, catalog: str, target: str, test_mode: bool = True) -> DataFrame:
    """One create statement per restorable table of ``catalog``, rewritten for ``target``.

    The captured definition is retargeted, made idempotent and stripped of
    table properties; in test mode its location line goes too, so a trial
    restore never points at real data.  Outside test mode a partitioned
    non-Delta table also gets a phase 51 partition-recovery statement.
    """
    t = F.lit(target)
    tables = planned_tables(enriched, catalog).select(
        "table_schema", "table_name", "ddl", restore_statement(F.col("ddl"), F.lit(catalog), t, test_mode).alias("statement")
    )
    name = dotted(t, F.col("table_schema"), F.col("table_name"))
    # One row per table key already: planned_tables groups by the key within one catalog.
    creates = _rows(tables, 50, "TABLE", name, F.col("statement"), "retry")
    if test_mode:
        return creates
    recover = tables.where(needs_partition_recovery(F.col("ddl")))
    target_table = qualified(t, F.col("table_schema"), F.col("table_name"))
    statement = F.concat(F.lit("ALTER TABLE "), target_table, F.lit(" RECOVER PARTITIONS"))
    return creates.unionByName(_rows(recover, 51, "TABLE", name, statement, "retry"))


def _grant(
    privileges: DataFrame, on: str, target_parts: list[Column], required: list[str]
) -> tuple[Column, Column, DataFrame]:
    keep = privileges
    for c in ["privilege_type", "grantee", *required]:
        keep = keep.where(F.col(c).isNotNull())
    statement = F.concat(
        F.lit("GRANT "),
        F.col("privilege_type"),
        F.lit(f" ON {on} "),
        qualified(*target_parts),
        F.lit(" TO "),
        quote_ident(F.col("grantee")),
    )
    return statement, dotted(*target_parts), keep


def plan_grants(
    catalog_privileges: DataFrame, schema_privileges: DataFrame, table_privileges: DataFrame, catalog: str, target: str
) -> DataFrame:
    """One GRANT per direct grant on the catalog, its schemas and its tables, aimed at ``target``.

    Grants on the default schema and on tables that are not restored are
    included; table grants are skipped on failure, the others stop the run.
    """
    t = F.lit(target)
    cat = filters.direct_grants(catalog_privileges, "catalog").where(F.col("catalog_name") == catalog)
    st, name, cat = _grant(cat, "CATALOG", [t], [])
    phase20 = _rows(cat, 20, "CATALOG", name, st, "stop")
    sch = filters.direct_grants(schema_privileges, "schema").where(F.col("catalog_name") == catalog)
    st, name, sch = _grant(sch, "SCHEMA", [t, F.col("schema_name")], ["schema_name"])
    phase40 = _rows(sch, 40, "SCHEMA", name, st, "stop")
    tab = filters.direct_grants(table_privileges, "table").where(F.col("table_catalog") == catalog)
    st, name, tab = _grant(tab, "TABLE", [t, F.col("table_schema"), F.col("table_name")], ["table_schema", "table_name"])
    phase60 = _rows(tab, 60, "TABLE", name, st, "skip")
    return phase20.unionByName(phase40).unionByName(phase60).distinct()


def _owner(df: DataFrame, kind: str, parts: list[Column], owner: str) -> Column:
    return F.concat(F.lit(f"ALTER {kind} "), qualified(*parts), F.lit(" SET OWNER TO "), quote_ident(F.col(owner)))


def plan_owners(catalogs: DataFrame, schemata: DataFrame, enriched: DataFrame, catalog: str, target: str) -> DataFrame:
    """Set-owner statements for the restored catalog, its user schemas and its restored tables.

    A NULL owner gives no statement.
    """
    t = F.lit(target)
    cat = catalogs.where((F.col("catalog_name") == catalog) & F.col("catalog_owner").isNotNull()).select("catalog_owner")
    phase11 = _rows(cat, 11, "CATALOG", t, _owner(cat, "CATALOG", [t], "catalog_owner"), "stop")
    sch = (
        filters.user_schemas(schemata.where(F.col("catalog_name") == catalog))
        .where(F.col("schema_owner").isNotNull())
        .select("schema_name", "schema_owner")
    )
    set_schema_owner = _owner(sch, "SCHEMA", [t, F.col("schema_name")], "schema_owner")
    phase31 = _rows(sch, 31, "SCHEMA", dotted(t, F.col("schema_name")), set_schema_owner, "stop")
    tables = (
        filters.restorable_tables(enriched)
        .where((F.col("table_catalog") == catalog) & F.col("ddl").isNotNull() & (F.col("ddl") != NO_DEFINITION))
        .where(F.col("table_owner").isNotNull())
        .select("table_schema", "table_name", "table_owner")
    )
    parts = [t, F.col("table_schema"), F.col("table_name")]
    phase70 = _rows(tables, 70, "TABLE", dotted(*parts), _owner(tables, "TABLE", parts, "table_owner"), "skip")
    return phase11.unionByName(phase31).unionByName(phase70).distinct()


def restore_plan(
    relations: dict[str, DataFrame],
    enriched: DataFrame,
    catalog: str,
    target: str,
    managed_location: str,
    test_mode: bool = True,
) -> DataFrame:
    """The whole ordered restore plan of one catalog's backup.

    ``relations`` holds the backed-up catalogs, schemata and privilege
    relations; ``enriched`` is the backed-up tables relation with its
    locations and definitions.
    """
    parts = [
        plan_namespaces(relations["catalogs"], relations["schemata"], catalog, target, managed_location),
        plan_owners(relations["catalogs"], relations["schemata"], enriched, catalog, target),
        plan_grants(
            relations["catalog_privileges"], relations["schema_privileges"], relations["table_privileges"], catalog, target
        ),
        plan_tables(enriched, catalog, target, test_mode),
    ]
    plan = parts[0]
    for p in parts[1:]:
        plan = plan.unionByName(p)
    return plan.orderBy("phase", "object_name", "statement")


def failed_restores(attempts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Tables whose latest restore attempt failed, with the error and the trial-restore statement to retry.

    The statement is the one the table plan gives for the table's own
    catalog and the attempt's target, or NULL when the plan has none.
    """
    failures = latest_failures(attempts)
    planned = planned_tables(enriched).select(*KEY, "ddl")
    joined = failures.join(planned, KEY, "left")
    statement = restore_statement(F.col("ddl"), F.col("table_catalog"), F.col("target_catalog"), True)
    return joined.select(*GROUP, "error", F.when(F.col("ddl").isNotNull(), statement).alias("ddl"))


def write_failures(attempts: DataFrame, enriched: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write the failed restores as relation ``tables_error`` under ``root``, replacing any earlier one."""
    return write_snapshot(failed_restores(attempts, enriched), root, "tables_error", fmt)
