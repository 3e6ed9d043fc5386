"""Ad-hoc read-only SQL over the five stored tables, capped at a number of rows.

A text is screened before it runs. Spark's parser turns it into a plan, and only what is on
the list may occur in it: reading steps, the stored tables and the query's own WITH names,
and Spark's built-in functions except those that run host code. Names that are computed, such as
``IDENTIFIER(...)``, are refused, as are scripts and files. Nothing is run while it is screened.

The text is then wrapped as a subquery under an outer LIMIT, on its own lines so a trailing
comment cannot swallow the closing bracket.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import configure
from encore.sources.tables import read_table

STORED_TABLES = ("plays", "past_skips", "playlist_tracks", "playlist_snapshots", "stream_counts")

_LEADING = re.compile(r"^\s*(?:--[^\n]*\n\s*|/\*.*?\*/\s*)*", re.S)

#: Words that a query may not hold outside single-quoted text.
REFUSED_WORDS = (
    "INSERT UPDATE DELETE DROP TRUNCATE ALTER CREATE REPLACE UPSERT MERGE GRANT REVOKE EXEC EXECUTE CALL COPY VACUUM "
    "ANALYZE EXPLAIN SHOW SET RESET INTO LOAD IMPORT"
)
_REFUSED = re.compile(rf"\b(?:{REFUSED_WORDS.replace(' ', '|')})\b", re.I)

#: Steps of a plan that only read and reshape rows.
READING_STEPS = (
    "Project Filter Aggregate Sort GlobalLimit LocalLimit Offset Tail Distinct Join LateralJoin SubqueryAlias UnresolvedRelation "
    "UnresolvedSubqueryColumnAliases UnresolvedHaving UnresolvedHint UnresolvedInlineTable LocalRelation OneRowRelation "
    "Union Intersect Except Generate WithWindowDefinition Pivot Unpivot Sample PipeOperator"
).split()
HOST_CODE = {"java_method", "reflect", "try_reflect"}

# A single-quoted text with all before it since the last one; comments, other quotes and typed literals such as DATE '...' stay.
_QUOTED = (r"""(?s)\G((?:[^'"`/-]++|--[^\n]*+|/\*.*?\*/|"(?:[^"\\]|\\.)*+"|`[^`]*+`|[-/])*+)"""
           r"""(?<!(?i:date|time|timestamp|ltz|ntz|interval|\bx|\br)\s{0,9})'(?:[^'\\]|\\.|'')*+'""")


class NotAQuery(ValueError):
    """The text does not start with SELECT or WITH."""


class NotAllowed(ValueError):
    """The query reads something other than the stored tables, or runs host code."""


def open_tables(spark: SparkSession, data_dir: str, listener_id: int | None = None) -> SparkSession:
    """A session of its own over the stored tables, so that questions asked at once cannot see each other's rows."""
    own = spark.newSession()
    register_tables(own, data_dir, listener_id=listener_id)
    return own


def register_tables(spark: SparkSession, data_dir: str, names=STORED_TABLES, listener_id: int | None = None) -> None:
    """Expose stored tables as temporary views under their own names, with instants in UTC.

    With ``listener_id`` the tables that hold listens show that listener's rows only.
    """
    configure(spark)
    for name in names:
        table = read_table(spark, data_dir, name)
        if listener_id is not None and "listener_id" in table.columns:
            table = table.where(F.col("listener_id") == listener_id)
        table.createOrReplaceTempView(name)


@lru_cache(maxsize=4)
def _functions(spark: SparkSession) -> frozenset[str]:
    return frozenset(row[0] for row in spark.sql("SHOW SYSTEM FUNCTIONS").collect()) - HOST_CODE


def _all(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _check_expression(node, functions: frozenset[str]) -> None:
    kind = node.getClass().getSimpleName()
    if kind == "UnresolvedFunction":
        name = [part.lower() for part in _all(node.nameParts())]
    elif kind == "UnresolvedGenerator":
        name = [node.name().funcName().lower()]
    elif "UnresolvedIdentifier" in kind:
        raise NotAllowed("computed names are not accepted")
    else:
        name = []
    if name and (len(name) > 1 or name[0] not in functions):
        raise NotAllowed(f"the function {'.'.join(name)} is not accepted")
    for child in _all(node.children()):
        _check_expression(child, functions)


def _check_plan(node, names: frozenset[str], functions: frozenset[str]) -> None:
    """Raise NotAllowed unless the plan only reads relations called by one of ``names``."""
    kind = node.getClass().getSimpleName()
    if kind == "UnresolvedWith":
        for definition in _all(node.innerChildren()):  # each sees those before it, and itself if it is recursive
            own = frozenset([definition.alias().lower()])
            _check_plan(definition, names | own if node.allowRecursion() else names, functions)
            names |= own
        return _check_plan(node.child(), names, functions)
    if kind == "UnresolvedTableValuedFunction":  # rows made of numbers; any other could read files
        if [part.lower() for part in _all(node.name())] != ["range"]:
            raise NotAllowed("of the functions that make tables only range is accepted")
    elif kind not in READING_STEPS:
        raise NotAllowed(f"{kind} is not accepted, as queries can only read the stored tables")
    if kind == "UnresolvedRelation":
        name = [part.lower() for part in _all(node.multipartIdentifier())]
        if len(name) > 1 or name[0] not in names:
            raise NotAllowed(f"only the stored tables can be read, not {'.'.join(name)}")
    for expression in _all(node.expressions()):
        _check_expression(expression, functions)
    for child in _all(node.children()) + _all(node.innerChildren()):
        _check_plan(child, names, functions)


def screen(spark: SparkSession, query: str) -> str:
    """The query without leading comments and final semicolon; raises an error if it may not run."""
    text = _LEADING.sub("", query).strip().rstrip(";").strip()
    if not re.match(r"(?:SELECT|WITH)\b", text, re.I):
        raise NotAQuery("only SELECT or WITH queries are accepted")
    if word := _REFUSED.search(re.sub(r"'(?:[^'\\]|\\.|'')*'", "''", text, flags=re.S)):
        raise NotAllowed(f"{word[0]} is not accepted outside quoted text")
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
    except ParseException as err:
        raise NotAllowed("the text is not one query") from err
    _check_plan(plan, frozenset(STORED_TABLES), _functions(spark))
    return text


def screen_texts(texts: DataFrame, column: str = "sql") -> DataFrame:
    """``texts`` with ``allowed``: whether each text may run as an ad-hoc query. NULL may not.

    What quoted text says never decides, so texts that differ in it only are screened once. The
    parser runs on the driver, which sees the remaining kinds of text one after another.
    """
    spark = texts.sparkSession
    kinds = texts.withColumn("_kind", F.regexp_replace(column, F.lit(_QUOTED), F.lit("$1''")))

    def allowed(text: str) -> bool:
        try:
            return bool(screen(spark, text))
        except ValueError:
            return False

    distinct = kinds.select("_kind").where(F.col("_kind").isNotNull()).distinct()
    good = spark.createDataFrame([(row[0], True) for row in distinct.toLocalIterator() if allowed(row[0])], "_kind string, allowed boolean")
    return kinds.drop("allowed").join(good, "_kind", "left").select(*[c for c in texts.columns if c != "allowed"], F.coalesce("allowed", F.lit(False)).alias("allowed"))


def adhoc_query(spark: SparkSession, sql: str, max_rows: int = 500) -> DataFrame:
    """Run one SELECT or WITH query over registered views, returning at most ``max_rows`` rows."""
    return spark.sql(f"SELECT * FROM (\n{screen(spark, sql)}\n) AS q\nLIMIT {int(max_rows)}")
