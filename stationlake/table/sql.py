"""Run user-supplied SQL against the lake's tables."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from stationlake.session import listing_options, session_options
from stationlake.table.catalog import Table, open_table, qualified_name
from stationlake.table.file_index import refresh_index
from stationlake.table.index_entries import has_index
from stationlake.table.manifests import get_live_manifests
from stationlake.table.rewrite import RewriteError, rows_after_pending_swap, sole_writer
from stationlake.table.snapshots import SnapshotError

# Plan node name prefixes for read-only metadata commands and commands that remove table files.
_METADATA_COMMANDS = ("Show", "Describe", "Explain")
_DESTRUCTIVE_COMMANDS = (
    "Truncate",
    "DropPartitions",
    "DropTable",
    "RenamePartitions",
    "RenameTable",
)
_STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def query_table(
    spark: SparkSession,
    statement: str,
    args: Mapping[str, object] | None = None,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Run a single read or write SQL statement, binding `:name` parameters from `args`.

    Pass the tables or views it references as `tables`; their file listings are refreshed.

    Read-only statements have no side effects and never wait for the lease. If a swap was
    interrupted, they see the table as if it had completed. All other statements run with exclusive
    write access to the tables and are rejected if they would delete snapshot files.
    """
    entries = [spark.catalog.getTable(name) for name in tables]
    names = {
        (e.database, e.name) for e in entries if e.tableType in ("MANAGED", "EXTERNAL")
    }
    physical_tables = [open_table(spark, *name) for name in sorted(names)]
    args = dict(args or {})
    parser = spark._jsparkSession.sessionState().sqlParser()
    inlined_sql = _inline_parameters(statement, args)
    plan = parser.parsePlan(inlined_sql)
    is_query = _is_query(parser, inlined_sql)
    is_write = not is_query and not plan.nodeName().startswith(_METADATA_COMMANDS)

    with ExitStack() as leases, session_options(spark, listing_options(spark)):
        for table in physical_tables if is_write else ():
            leases.enter_context(sole_writer(table))
            if get_live_manifests(table) and _is_destructive(table, plan):
                raise SnapshotError(
                    f"Expire the snapshots of {table.name} before this statement"
                )
        for name in tables:
            spark.catalog.refreshTable(name)
        result_df = (
            _read(spark, statement, args, physical_tables)
            if is_query
            else spark.sql(statement, args)
        )
        for table in physical_tables if is_write else ():
            if has_index(table) and spark.catalog.tableExists(table.name):
                refresh_index(table)
    return result_df


def _read(
    spark: SparkSession, statement: str, args: dict, tables: Sequence[Table]
) -> DataFrame:
    """Run a query, shadowing each table that has a pending swap with a same-named temp view."""
    shadowed_tables = []
    with ExitStack() as views:
        for table in tables:
            if (post_swap_df := rows_after_pending_swap(table)) is not None:
                post_swap_df.createTempView(table.short_name)
                views.callback(spark.catalog.dropTempView, table.short_name)
                statement = _strip_database_qualifier(table, statement)
                args = {
                    name: _strip_database_qualifier(table, value)
                    for name, value in args.items()
                }
                shadowed_tables.append(table)
        result_df = spark.sql(statement, args)
    for table in shadowed_tables:
        relation = f"{table.database}.{table.short_name}[".lower()
        if relation in result_df._jdf.queryExecution().analyzed().toString().lower():
            raise RewriteError(
                f"{table.name} is being swapped; until then, name it directly"
            )
    return result_df


def _strip_database_qualifier(table: Table, value: object) -> object:
    """Strip the database qualifier from references to the table, except in string literals."""
    if not isinstance(value, str):
        return value
    parts = (f"`?{re.escape(part)}`?" for part in (table.database, table.short_name))
    name_pattern = (
        r"(?<![\w`])(?:`?spark_catalog`?\.)?" + r"\.".join(parts) + r"(?![\w`])"
    )
    pattern = re.compile(f"({_STRING_LITERAL_PATTERN})|{name_pattern}", re.IGNORECASE)
    return pattern.sub(
        lambda match: match[1] or qualified_name(table.short_name), value
    )


def _inline_parameters(statement: str, args: Mapping[str, object]) -> str:
    """Inline parameters so the statement can be parsed and classified. The result is never run."""

    def render_parameter(match: re.Match) -> str:
        if match[2] not in args:
            return match[0]
        value = args[match[2]]
        return repr(
            value if isinstance(value, int) else re.sub(r"[^\w.`]", "_", str(value))
        )

    return re.sub(
        rf"({_STRING_LITERAL_PATTERN})|(?<![:\w]):(\w+)", render_parameter, statement
    )


def _is_query(parser, statement: str) -> bool:
    try:
        parser.parseQuery(statement.rstrip().rstrip(";"))
    except ParseException:
        return False
    return not any(
        "Insert" in node.nodeName() for node in _walk_plan(parser.parsePlan(statement))
    )


def _is_destructive(table: Table, plan) -> bool:
    """Return whether the plan overwrites, truncates, drops or renames the table or a partition."""
    table_pattern = re.compile(rf"\b{re.escape(table.short_name)}\b", re.IGNORECASE)
    for node in _walk_plan(plan):
        if node.nodeName() == "InsertIntoStatement":
            if node.overwrite() and table_pattern.search(node.table().toString()):
                return True
        elif node.nodeName().startswith(_DESTRUCTIVE_COMMANDS) and table_pattern.search(
            node.toString()
        ):
            return True
    return False


def _walk_plan(plan) -> Iterator:
    yield plan
    children = plan.children().iterator()
    while children.hasNext():
        yield from _walk_plan(children.next())
