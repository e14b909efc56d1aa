"""URL allowlists and blocklists, applied as a sort-merge range join in DataFrame operations only.

With domain labels reversed, a host and all its subdomains share a prefix, and the keys with a given
prefix form an interval in sort order. These intervals are nested or disjoint, so a sweep over the
sorted keys can track the open ones on a stack. The first sweep matches each URL to listed hosts,
including parent domains, and the second matches those hosts' rules by path prefix. Rules are never
broadcast or collected, so a list can be as large as the crawl.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
)

from apronlake.llm.columns import (
    with_struct_fields,
    large_literal,
    text_or_empty,
    unique_column_name,
)
from apronlake.operators.frames import union_all
from apronlake.operators.skew import in_even_slices

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Reverse the domain labels, e.g. ``www.example.org`` becomes ``org.example.www.``"""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("#"), path)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read long lists as tables."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rule_array = large_literal(
        records, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix
    of the URL's. The longest rule takes precedence, then the longer host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Rules without a host or verdict are ignored, and a null
    rule path is treated as empty.
    """
    url = text_or_empty(url_column)
    parsed_url = struct(
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    key_col, rule_col = (
        unique_column_name(pages, name) for name in ("known_address", "deciding_rule")
    )
    best_rules = _find_best_matching_rules(
        pages.select(parsed_url.alias("probe")).distinct(), rules
    )
    joined = pages.join(
        best_rules.toDF(key_col, rule_col), parsed_url.eqNullSafe(col(key_col)), "left"
    )
    result = struct(
        parsed_url["host"].alias("host"),
        parsed_url["path"].alias("path"),
        col(rule_col)["rule"].alias("rule"),
        coalesce(col(rule_col)["verdict"], lit(default)).alias("verdict"),
    )
    return with_struct_fields(joined, result, ["host", "path", "rule", "verdict"]).drop(
        key_col, rule_col
    )


def _find_best_matching_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority matching rule for each URL, omitting URLs with no match."""
    rules = rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    host_prefixes = rules.select(
        _host_key(host).alias("key"), _host_key(host).alias("entry")
    )
    host_probes = parsed_urls.withColumn("key", _host_key(col("probe.host")))
    host_matches = _join_on_prefix(host_probes, host_prefixes.distinct())

    priority = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("rule"),
    )
    path_prefixes = rules.groupBy(_path_key(_host_key(host), path).alias("key")).agg(
        F.max(priority).alias("entry")
    )
    path_probes = host_matches.select(
        "probe", _path_key(col("entry"), col("probe.path")).alias("key")
    )
    return (
        _join_on_prefix(path_probes, path_prefixes).groupBy("probe").agg(F.max("entry"))
    )


def _join_on_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``probe`` to every ``entry`` whose ``key`` is a prefix of the probe's ``key``.

    The sorted events are split into evenly sized slices and swept in parallel. A hot host can span
    several slices, which avoids skew. Each slice first pushes the intervals still open from earlier
    slices.
    """
    key = col("key").cast("binary")
    step = col("step")
    pushes = prefixes.select(key.alias("at"), lit(1).alias("step"), "entry")
    pops = pushes.withColumns(
        {"at": concat("at", lit(_UPPER_BOUND_SENTINEL)), "step": lit(-1)}
    )
    lookups = probes.select(key.alias("at"), lit(0).alias("step"), "probe")
    events = in_even_slices(
        union_all([pushes, pops, lookups]), ["at"], [step.desc(), "probe"]
    )

    bounds = events.filter(step != 0)
    slice_ranges = bounds.groupBy("entry").agg(
        F.min("at").alias("at"),
        F.min("slice").alias("opens"),
        F.max("slice").alias("closes"),
    )
    later_slices = explode(sequence(col("opens") + 1, "closes")).alias("slice")
    carryover = slice_ranges.filter("opens < closes").select(
        "at", expr("1 AS step"), "entry", later_slices
    )

    slice_window = Window.partitionBy("slice").orderBy("at", step.desc())
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def with_depth(df: DataFrame) -> DataFrame:
        return union_all([df, carryover]).withColumn(
            "depth", F.sum(step).over(running_window).cast("int")
        )

    def get_stack_entry(level: int) -> Column:
        pushed = when((step == 1) & (col("depth") == level), col("entry"))
        return last(pushed, ignorenulls=True).over(running_window)

    max_depth = with_depth(bounds).agg(F.max("depth")).first()[0] or 1
    stack = F.slice(
        array(*map(get_stack_entry, range(1, max_depth + 1))), 1, col("depth")
    )
    events_with_stack = with_depth(events).withColumn("stack", stack)
    return events_with_stack.filter(step == 0).select(
        "probe", explode("stack").alias("entry")
    )
