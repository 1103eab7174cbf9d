"""Constraint checks over the loaded tables.

Parquet enforces no constraint, so each class of constraint becomes a query
that returns its violations as (rule_id, table_name, record_key, detail).

A rule is a SQL predicate over a row plus a SQL expression for its detail
text.  Row-level checks of one table share a single scan: every rule
contributes ``CASE WHEN predicate THEN named_struct(...) END`` to an array,
and the non-null entries are exploded, all in one ``selectExpr``.  A rule
whose predicate is null passes (only the required-column check looks at
nulls).  Output rows are collapsed per (rule, table, record key), so rows
repeated in every column give one violation.
"""

from __future__ import annotations

from collections.abc import Container, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.sources.schemas import TABLES, Table
from procurelens.sources.tables import Tables, as_tables

VIOLATION_COLUMNS = ("rule_id", "table_name", "record_key", "detail")

# (rule_id, SQL predicate that is true for a violating row, SQL detail expression)
Rule = tuple[str, str, str]


def quote(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class V:
    """A column value inside a detail text (null shows as 'null')."""

    def __init__(self, sql: str):
        self.sql = sql


def detail(*parts) -> str:
    """A detail text from literal strings and ``V`` values."""
    rendered = [f"coalesce(CAST({p.sql} AS STRING), 'null')" if isinstance(p, V) else quote(p) for p in parts]
    return rendered[0] if len(rendered) == 1 else f"concat({', '.join(rendered)})"


def collapse(violations: DataFrame) -> DataFrame:
    """One row per (rule, table, record key), keeping the smallest detail."""
    return violations.groupBy("rule_id", "table_name", "record_key").agg(F.min("detail").alias("detail"))


def flag_rows(df: DataFrame, table: str, key: str, rules: Iterable[Rule]) -> DataFrame:
    """Violations of several row rules of one table from a single scan."""
    rules = list(rules)
    if not rules:
        return empty_violations(df.sparkSession)
    cases = ", ".join(
        f"CASE WHEN {cond} THEN named_struct('rule_id', {quote(rule_id)}, 'detail', CAST({text} AS STRING)) END"
        for rule_id, cond, text in rules
    )
    return df.selectExpr(
        f"CAST({key} AS STRING) AS record_key", f"explode(array_compact(array({cases}))) AS hit"
    ).selectExpr("hit.rule_id AS rule_id", f"{quote(table)} AS table_name", "record_key", "hit.detail AS detail")


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "rule_id string, table_name string, record_key string, detail string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (matched by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f) if f.columns == out.columns else out.unionByName(f)
    return out


def required_rules(spec: Table) -> list[Rule]:
    return [
        (f"required:{c.name}", f"{c.name} IS NULL", detail(f"{c.name} is null"))
        for c in spec.columns
        if not c.nullable
    ]


def domain_rules(spec: Table) -> list[Rule]:
    rules = []
    for c in spec.columns:
        if c.allowed is None:
            continue
        values = ", ".join(c.allowed if c.name.endswith("_flag") else [quote(v) for v in c.allowed])
        rules.append(
            (
                f"domain:{c.name}",
                f"{c.name} IS NOT NULL AND {c.name} NOT IN ({values})",
                detail(f"{c.name} = '", V(c.name), "'"),
            )
        )
    return rules


def range_rules(spec: Table) -> list[Rule]:
    rules = []
    for c in spec.columns:
        if c.sign == "positive":
            cond, text = f"{c.name} <= 0", "must be above 0"
        elif c.sign == "non_negative":
            cond, text = f"{c.name} < 0", "must not be negative"
        elif c.sign == "percent":
            cond, text = f"({c.name} < 0 OR {c.name} > 100)", "must lie in 0 to 100"
        else:
            continue
        rules.append((f"range:{c.name}", cond, detail(f"{c.name} = ", V(c.name), f" {text}")))
    return rules


FORMAT_COLUMNS = {
    "purchase_orders": (("document_currency", "currency"),),
    "invoices": (("invoice_currency", "currency"),),
    "data_quality_issues": (("issue_description", "text"),),
}


def format_rules(spec: Table) -> list[Rule]:
    rules = []
    for name, kind in FORMAT_COLUMNS.get(spec.name, ()):
        if kind == "currency":
            rules.append(
                (f"format:{name}", f"length({name}) <> 3", detail(f"{name} '", V(name), "' is not 3 characters"))
            )
        else:
            rules.append((f"format:{name}", f"trim({name}) = ''", detail(f"{name} is blank")))
    return rules


def blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


# The multi-column rule of each table as a 'fails' predicate (null passes).
INVARIANTS = {
    "goods_receipts": """
        (receipt_status IN ('posted', 'reversed') AND NOT (received_quantity = accepted_quantity + rejected_quantity))
        OR (receipt_status = 'under review' AND (accepted_quantity <> 0 OR rejected_quantity <> 0))""",
    "invoices": f"""
        invoice_date > invoice_received_date
        OR posting_date < invoice_received_date
        OR (blocked_flag = 1 AND {blank("block_reason")})
        OR (blocked_flag = 0 AND block_reason IS NOT NULL)""",
    "invoice_items": "invoiced_amount <> round(invoiced_quantity * invoiced_unit_price, 2)",
    "payments": f"""
        (payment_status = 'paid' AND NOT (payment_date IS NOT NULL AND payment_date = payment_status_date
                                          AND NOT {blank("clearing_reference")}))
        OR (payment_status <> 'paid' AND NOT (payment_date IS NULL AND clearing_reference IS NULL))""",
    "change_requests": """
        ((decision_date IS NULL) <> (status IN ('submitted', 'under review')))
        OR decision_date < requested_date""",
    "data_quality_issues": """
        ((resolved_date IS NOT NULL) <> (issue_status = 'resolved'))
        OR resolved_date < detected_date""",
}


def invariant_rules(spec: Table) -> list[Rule]:
    cond = INVARIANTS.get(spec.name)
    if cond is None:
        return []
    return [(f"{spec.name}:invariant", f"({cond})", detail(f"breaks the {spec.name} row rule"))]


RULE_KINDS = {
    "required": required_rules,
    "domain": domain_rules,
    "range": range_rules,
    "format": format_rules,
    "invariant": invariant_rules,
}


def row_checks(t: Tables, kinds: Iterable[str], tables: Iterable[str] | None = None) -> DataFrame:
    """Violations of the given row-rule kinds, one scan per table."""
    kinds = list(kinds)
    frames = []
    for name in tables or TABLES:
        spec = TABLES[name]
        rules = [r for k in kinds for r in RULE_KINDS[k](spec)]
        if rules:
            frames.append(flag_rows(t.table(name), name, spec.key, rules))
    return collapse(union_all(frames)) if frames else empty_violations(t.spark)


def check_required(source, root: str | None = None) -> DataFrame:
    """Nulls in required columns of every table ('required:<column>')."""
    return row_checks(as_tables(source, root), ["required"])


def check_domains(source, root: str | None = None) -> DataFrame:
    """Enumeration values outside their allowed lists and flags other than 0
    or 1 ('domain:<column>'); comparison is exact."""
    return row_checks(as_tables(source, root), ["domain"])


def check_ranges(source, root: str | None = None) -> DataFrame:
    """Numbers outside their allowed ranges ('range:<column>')."""
    return row_checks(as_tables(source, root), ["range"])


def check_formats(source, root: str | None = None) -> DataFrame:
    """Currency codes that are not three characters and blank issue
    descriptions ('format:<column>')."""
    return row_checks(as_tables(source, root), ["format"], FORMAT_COLUMNS)


def check_row_invariants(source, root: str | None = None) -> DataFrame:
    """Rows that break their table's multi-column rule ('<table>:invariant')."""
    return row_checks(as_tables(source, root), ["invariant"], INVARIANTS)


def unique_key_sets(spec: Table) -> list[tuple[str, ...]]:
    return [(spec.key,), *spec.unique_keys]


def check_unique_keys(source, root: str | None = None) -> DataFrame:
    """Key values held by more than one row ('unique:<columns>'), for each
    table's first column and its other unique keys.  Rows with a null key
    part are skipped; rows repeated in every column count as repeats."""
    t = as_tables(source, root)
    # Every key of every table goes into one stream keyed by (number of the rule,
    # key values) and is counted by a single aggregation.
    checked = [(name, cols) for name, spec in TABLES.items() for cols in unique_key_sets(spec)]
    frames = [
        t.table(name)
        .dropna(subset=list(cols))
        .selectExpr(f"{k} AS rule", f"array({', '.join(f'CAST({c} AS STRING)' for c in cols)}) AS key_values")
        for k, (name, cols) in enumerate(checked)
    ]
    repeated = (
        union_all(frames).groupBy("rule", "key_values").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    )
    return repeated.selectExpr(
        f"array({', '.join(quote('unique:' + ','.join(cols)) for _, cols in checked)})[rule] AS rule_id",
        f"array({', '.join(quote(name) for name, _ in checked)})[rule] AS table_name",
        "array_join(key_values, '|') AS record_key",
        "concat('held by ', CAST(n AS STRING), ' rows') AS detail",
    )


def check_foreign_keys(source, root: str | None = None, checked: Container[tuple[str, str]] = ()) -> DataFrame:
    """References that point at no row of the referenced table
    ('reference:<column>'); null references pass.  The (table, column) pairs in
    ``checked`` are left to the caller."""
    t = as_tables(source, root)
    orphans = []
    for name, spec in TABLES.items():
        for column, parent, parent_column in spec.references:
            if (name, column) in checked:
                continue
            keys = t.keyed(parent).selectExpr(f"CAST({parent_column} AS STRING) AS ref")
            orphans.append(
                t.table(name)
                .filter(F.col(column).isNotNull())
                .selectExpr(
                    f"{quote('reference:' + column)} AS rule_id",
                    f"{quote(name)} AS table_name",
                    f"CAST({spec.key} AS STRING) AS record_key",
                    f"{quote(parent)} AS parent_table",
                    f"CAST({column} AS STRING) AS ref",
                )
                .join(keys, "ref", "left_anti")
            )
    return collapse(
        union_all(orphans).selectExpr(
            "rule_id",
            "table_name",
            "record_key",
            f"concat({quote(chr(39))}, ref, {quote(chr(39) + ' not in ')}, parent_table) AS detail",
        )
    )


def table_row_counts(t: Tables, resent: bool = False) -> DataFrame:
    """Rows per table.  Receipts that were sent twice count once, unless ``resent`` rows are wanted."""
    rows = {name: t.receipts if name == "goods_receipts" and not resent else t.table(name) for name in TABLES}
    names = union_all([df.selectExpr(f"{quote(name)} AS table_name") for name, df in rows.items()])
    return names.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("actual_count"))


def check_row_counts(source, expected: DataFrame, root: str | None = None) -> DataFrame:
    """Each table's row count against control totals ``expected``
    (table_name, expected_count); every table of either side appears."""
    t = as_tables(source, root)
    actual = table_row_counts(t)
    both = actual.join(expected.select("table_name", F.col("expected_count").cast("long")), "table_name", "full")
    return both.select(
        "table_name",
        "expected_count",
        F.coalesce(F.col("actual_count"), F.lit(0)).cast("long").alias("actual_count"),
        (F.coalesce(F.col("actual_count"), F.lit(0)) - F.col("expected_count")).cast("long").alias("difference"),
        (F.coalesce(F.col("actual_count"), F.lit(0)) == F.col("expected_count")).alias("matches"),
    ).orderBy("table_name")


def manifest_row_counts(source, root: str | None = None) -> DataFrame:
    """Each table's row count against the counts that the sending systems state
    in ``row_count_manifest``, summed over a table's batches."""
    t = as_tables(source, root)
    stated = t.spark.read.parquet(f"{t.root}/row_count_manifest.parquet")
    totals = stated.groupBy("table_name").agg(F.sum("stated_row_count").alias("expected_count"))
    return check_row_counts(t, totals)
