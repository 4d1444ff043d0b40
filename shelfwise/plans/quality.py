"""Data-quality checks on the raw facts and the built marts.

Every check returns rows of the common report schema
(:data:`shelfwise.operators.report.REPORT_SCHEMA`); the suite is their
union and passes only without a FAIL row.  Checks run as Spark jobs over
whole tables: each fact is scanned once for all its key rules, and each
reconciliation is one aggregation plus one match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import key_text, nan_to_null, sum0, truthy_flag
from shelfwise.operators.report import (FAIL, INFO, PASS, SKIP, build_report, fixed_report,
                                        smallest_examples)
from shelfwise.operators.statistics import key_counts
from shelfwise.plans import marts
from shelfwise.plans.marts import GRAIN
from shelfwise.plans.staging import stock_theoretical

TOLERANCE = 1e-6
STOCK_BALANCE_FAIL_SHARE = 0.03

# Target dimension of each key role: (dimension table, key column).
DIMENSION_KEYS = {
    "date": ("dim_date", "Date_ID"),
    "product": ("dim_product", "Product_ID"),
    "store": ("dim_store", "Store_ID"),
    "supplier": ("dim_supplier", "Supplier_ID"),
    "channel": ("dim_channel", "Channel_ID"),
    "currency": ("dim_currency", "Currency_ID"),
}

# The 32 foreign-key rules: fact -> [(column, target dimension)].
FOREIGN_KEY_RULES = {
    "fact_sales": [("Date_ID", "date"), ("Product_ID", "product"), ("Channel_ID", "channel"),
                   ("Store_ID", "store"), ("Currency_ID", "currency")],
    "fact_returns": [("Product_ID", "product"), ("Channel_ID", "channel"), ("Store_ID", "store"),
                     ("Currency_ID", "currency"), ("Date_ID", "date"), ("Date_ID_Return", "date")],
    "fact_inventory_snapshot": [("Date_ID", "date"), ("Product_ID", "product"), ("Store_ID", "store")],
    "fact_purchase_orders": [("Product_ID", "product"), ("Store_ID", "store"), ("Supplier_ID", "supplier"),
                             ("Currency_ID", "currency"), ("Date_ID_PO", "date"),
                             ("Date_ID_ExpectedArrival", "date"), ("Date_ID_ActualArrival", "date")],
    "fact_supplier_invoices": [("Supplier_ID", "supplier"), ("Currency_ID", "currency"),
                               ("Date_ID_Invoice", "date"), ("Date_ID_Due", "date"), ("Date_ID_Paid", "date")],
    "fact_logistics_events": [("product_id", "product"), ("from_store_id", "store"), ("to_store_id", "store"),
                              ("supplier_id", "supplier"), ("channel_id", "channel"), ("date_id_event", "date")],
}

# Natural keys for the duplicate report.
NATURAL_KEYS = {
    "dim_date": ("Date_ID",), "dim_product": ("Product_ID",), "dim_store": ("Store_ID",),
    "dim_supplier": ("Supplier_ID",), "dim_channel": ("Channel_ID",), "dim_currency": ("Currency_ID",),
    "fact_sales": ("Sales_Line_ID",), "fact_returns": ("Return_ID",),
    "fact_inventory_snapshot": ("Date_ID", "Product_ID", "Store_ID"),
    "fact_purchase_orders": ("PO_ID", "PO_Line_ID"),
    "fact_supplier_invoices": ("Invoice_ID", "PO_ID", "PO_Line_ID"),
    "fact_logistics_events": ("event_id",),
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# --------------------------------------------------------------------------
# Keys

def fact_key_usage(tables) -> tuple[DataFrame, list[str]]:
    """Distinct non-null key values per rule with their fact row counts and
    whether the target dimension lacks them.

    Each fact is read once: its key columns are unpivoted into
    (subject, target, value) rows and counted, which combines map-side, so
    a dominant key value costs one row per task.  Returns the usage frame
    and the subjects skipped for a missing column.
    """
    parts, skipped = [], []
    for fact, rules in FOREIGN_KEY_RULES.items():
        df = tables[fact]
        present = [(c, t) for c, t in rules if c in df.columns]
        skipped += [f"{fact}.{c}" for c, _ in rules if c not in df.columns]
        if not present:
            continue
        pairs = F.array(*[F.struct(F.lit(f"{fact}.{c}").alias("subject"), F.lit(t).alias("target"),
                                   F.col(c).cast("long").alias("key_value")) for c, t in present])
        parts.append(df.select(F.inline(pairs)))
    usage = (_union(parts).where(F.col("key_value").isNotNull())
             .groupBy("subject", "target", "key_value").agg(F.count(F.lit(1)).alias("Fact_Rows")))
    dims = _union([tables[d].select(F.lit(t).alias("__target"), F.col(k).cast("long").alias("__key"))
                   for t, (d, k) in DIMENSION_KEYS.items()]).distinct()
    usage = usage.join(dims, (F.col("target") == F.col("__target")) & (F.col("key_value") == F.col("__key")),
                       "left")
    return usage.select("subject", "target", "key_value", "Fact_Rows",
                        F.col("__key").isNull().alias("Orphan")), skipped


def orphan_keys(tables) -> DataFrame:
    """Every distinct fact key value missing from its dimension, with the
    number of fact rows that carry it."""
    usage, _ = fact_key_usage(tables)
    return usage.where("Orphan").select("subject", "key_value", "Fact_Rows")


def check_foreign_keys(tables) -> DataFrame:
    usage, skipped = fact_key_usage(tables)
    counts = usage.groupBy("subject").agg(F.count(F.lit(1)).alias("n_total"),
                                          F.count_if("Orphan").alias("n_bad"))
    examples = smallest_examples(usage.where("Orphan"), ["key_value"], F.col("key_value").cast("string"))
    subjects = [f"{fact}.{c}" for fact, rules in FOREIGN_KEY_RULES.items() for c, _ in rules
                if f"{fact}.{c}" not in skipped]
    report = build_report("keys", "foreign_key", counts, examples, subjects=subjects)
    if skipped:
        report = report.unionByName(fixed_report(tables.spark, [
            ("keys", "foreign_key", s, None, None, None, 0, SKIP, []) for s in skipped]))
    return report


def _missing_po_pairs(fact_invoices: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Distinct invoice (PO_ID, PO_Line_ID) pairs with a flag for pairs no
    PO line has; null components compare equal."""
    inv = fact_invoices.select("PO_ID", "PO_Line_ID").distinct()
    po = fact_pos.select(F.col("PO_ID").alias("__po"), F.col("PO_Line_ID").alias("__line")).distinct()
    cond = F.col("PO_ID").eqNullSafe(F.col("__po")) & F.col("PO_Line_ID").eqNullSafe(F.col("__line"))
    return inv.join(po.withColumn("__hit", F.lit(True)), cond, "left").select(
        "PO_ID", "PO_Line_ID", F.col("__hit").isNull().alias("Missing"))


def check_po_linkage(fact_invoices: DataFrame, fact_pos: DataFrame) -> DataFrame:
    if not {"PO_ID", "PO_Line_ID"} <= set(fact_invoices.columns) & set(fact_pos.columns):
        return fixed_report(fact_pos.sparkSession, [("keys", "po_linkage", "fact_supplier_invoices.(PO_ID, PO_Line_ID)",
                                                     None, None, None, 0, SKIP, [])])
    pairs = _missing_po_pairs(fact_invoices, fact_pos).withColumn(
        "subject", F.lit("fact_supplier_invoices.(PO_ID, PO_Line_ID)"))
    counts = pairs.groupBy("subject").agg(F.count(F.lit(1)).alias("n_total"), F.count_if("Missing").alias("n_bad"))
    examples = smallest_examples(pairs.where("Missing"), ["PO_ID", "PO_Line_ID"],
                                 key_text("PO_ID", "PO_Line_ID", sep="-"))
    return build_report("keys", "po_linkage", counts, examples,
                        subjects=["fact_supplier_invoices.(PO_ID, PO_Line_ID)"])


def invoice_lines_without_po(fact_invoices: DataFrame, fact_pos: DataFrame) -> DataFrame:
    """Invoice lines whose PO link matches no PO line, per missing pair.

    Invoices are aggregated per link before the match: every service
    invoice shares the (null, null) link, so matching raw lines would send
    all of them to one task, while the aggregate combines them map-side.
    """
    per_link = fact_invoices.groupBy("PO_ID", "PO_Line_ID").agg(
        F.count(F.lit(1)).alias("Invoice_Lines"), F.countDistinct("Invoice_ID").alias("Invoices"),
        sum0("Invoiced_Amount").cast("decimal(28,2)").alias("Invoiced_Amount"))
    po = fact_pos.select(F.col("PO_ID").alias("__po"), F.col("PO_Line_ID").alias("__line")).distinct()
    cond = F.col("PO_ID").eqNullSafe(F.col("__po")) & F.col("PO_Line_ID").eqNullSafe(F.col("__line"))
    return per_link.join(po, cond, "left_anti")


# --------------------------------------------------------------------------
# Grain and inventory

def grain_report_counts(df: DataFrame, subject: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    per_key = key_counts(df, keys).withColumn("subject", F.lit(subject))
    counts = per_key.groupBy("subject").agg(F.sum("count").alias("n_total"),
                                            F.sum(F.col("count") - 1).alias("n_bad"))
    # An empty table still reports zero rows.
    counts = _union([counts, df.sparkSession.range(1).select(
        F.lit(subject).alias("subject"), F.lit(0).cast("long").alias("n_total"),
        F.lit(0).cast("long").alias("n_bad"))]).groupBy("subject").agg(
        F.max("n_total").alias("n_total"), F.max("n_bad").alias("n_bad"))
    examples = smallest_examples(per_key.where(F.col("count") > 1), list(keys), key_text(*keys))
    return counts, examples


def check_grain(subjects: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Duplicate keys per subject; a missing key column fails the subject.

    Subjects keyed by one integer column (the dimensions) are stacked and
    counted in a single aggregation; composite keys are counted per subject.
    """
    reports, single = [], []
    spark = next(iter(subjects.values()))[0].sparkSession
    for subject, (df, keys) in subjects.items():
        if any(k not in df.columns for k in keys):
            reports.append(fixed_report(spark, [("grain", "duplicate_keys", subject, None, None, None, 0,
                                                 FAIL, [])]))
        elif len(keys) == 1 and dict(df.dtypes)[keys[0]] in ("bigint", "int", "smallint", "tinyint"):
            single.append((subject, df.select(F.lit(subject).alias("subject"),
                                              F.col(keys[0]).cast("long").alias("key"))))
        else:
            counts, examples = grain_report_counts(df, subject, keys)
            reports.append(build_report("grain", "duplicate_keys", counts, examples))
    if single:
        per_key = _union([df for _, df in single]).groupBy("subject", "key").count()
        counts = per_key.groupBy("subject").agg(F.sum("count").alias("n_total"),
                                                F.sum(F.col("count") - 1).alias("n_bad"))
        examples = smallest_examples(per_key.where(F.col("count") > 1), ["key"], key_text("key"))
        reports.append(build_report("grain", "duplicate_keys", counts, examples,
                                    subjects=[name for name, _ in single]))
    return _union(reports)


def check_row_count(fact_inventory: DataFrame, inventory: DataFrame) -> DataFrame:
    both = _union([fact_inventory.select(F.lit(0).alias("__src")), inventory.select(F.lit(1).alias("__src"))])
    n = both.agg(F.count_if(F.col("__src") == 0).alias("n_total"),
                 F.abs(F.count_if(F.col("__src") == 0) - F.count_if(F.col("__src") == 1)).alias("n_bad"))
    counts = n.withColumn("subject", F.lit("fact_inventory_snapshot vs inventory_mart"))
    return build_report("inventory", "row_count", counts, None,
                        status=lambda total, bad: F.when(bad == 0, F.lit(PASS)).otherwise(F.lit(FAIL)))


BALANCE_OPERANDS = ("Stock_Begin", "Units_Sold", "Units_Replenished", "Units_Returned_Resellable",
                    "Units_Shrinkage", "Stock_End")


def check_stock_balance(inventory: DataFrame, fail_share: float = STOCK_BALANCE_FAIL_SHARE) -> DataFrame:
    missing = [c for c in BALANCE_OPERANDS if c not in inventory.columns]
    if missing:
        return fixed_report(inventory.sparkSession, [("inventory", "stock_balance", "inventory_mart", None, None,
                                                      None, 0, SKIP, [])])
    inv = inventory.select("Date_ID", "Product_ID", "Store_ID",
                           *[nan_to_null(c).alias(c) for c in BALANCE_OPERANDS])
    diff = stock_theoretical(inv) - F.col("Stock_End")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BALANCE_OPERANDS])
    flagged = inv.select("Date_ID", "Product_ID", "Store_ID", F.lit("inventory_mart").alias("subject"),
                         F.coalesce(F.bround(diff, 6) != 0, F.lit(True)).alias("Bad"), any_null.alias("Null_Operand"))
    counts = flagged.groupBy("subject").agg(F.count(F.lit(1)).alias("n_total"), F.count_if("Bad").alias("n_bad"),
                                            F.count_if(F.col("Bad") & F.col("Null_Operand")).alias("n_null_mismatch"))
    counts = _union([counts, inventory.sparkSession.range(1).select(
        F.lit("inventory_mart").alias("subject"), F.lit(0).cast("long").alias("n_total"),
        F.lit(0).cast("long").alias("n_bad"), F.lit(0).cast("long").alias("n_null_mismatch"))]) \
        .groupBy("subject").agg(*[F.max(c).alias(c) for c in ("n_total", "n_bad", "n_null_mismatch")])
    keys = ["Date_ID", "Product_ID", "Store_ID"]
    examples = smallest_examples(flagged.where("Bad"), keys, key_text(*keys))
    status = (lambda total, bad: F.when(F.try_divide(bad.cast("double"), total.cast("double")) > fail_share,
                                        F.lit(FAIL)).otherwise(F.lit(PASS)))
    return build_report("inventory", "stock_balance", counts, examples, status=status)


# --------------------------------------------------------------------------
# Bridge reconciliation

BRIDGE_COMPARED = ("Units_Sold_Month", "Net_Sales_Month", "Gross_Profit_Month", "Return_Qty_Month",
                   "Units_Replenished_Month", "Units_Shrinkage_Month", "Stock_End_Month",
                   "PO_Qty_Ordered_Month", "PO_Qty_Received_Month")


def _null_safe_on(keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def bridge_rebuild(fact_sales: DataFrame, fact_returns: DataFrame, fact_inventory: DataFrame,
                   fact_pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """The bridge measures rebuilt a second, independent way: each fact is
    aggregated on its own and the results are matched to the sales grains
    with null-safe left joins."""
    out = marts.sales_monthly(fact_sales, calendar)
    for other in (marts.returns_monthly(fact_returns, calendar),
                  marts.inventory_monthly(fact_inventory, calendar),
                  marts.po_monthly(fact_pos, calendar)):
        renamed = other.select(*[F.col(k).alias(f"__r_{k}") for k in GRAIN],
                               *[c for c in other.columns if c not in GRAIN])
        out = out.join(renamed, _null_safe_on(GRAIN, "__r_"), "left").drop(*[f"__r_{k}" for k in GRAIN])
    return out


def _match_sides(left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Null-safe full outer match of two frames unique on ``keys``: both
    are tagged, stacked and collapsed by key in one shuffle, giving
    ``m_<x>``/``r_<x>`` columns and presence flags."""
    l = left.select(*keys, *[F.col(m).alias(f"m_{m}") for m in measures], F.lit(True).alias("__in_m"))
    r = right.select(*keys, *[F.col(m).alias(f"r_{m}") for m in measures], F.lit(True).alias("__in_r"))
    both = _union([l, r])
    aggs = [F.max(f"m_{m}").alias(f"m_{m}") for m in measures] + [F.max(f"r_{m}").alias(f"r_{m}") for m in measures]
    aggs += [F.coalesce(F.max("__in_m"), F.lit(False)).alias("__in_m"),
             F.coalesce(F.max("__in_r"), F.lit(False)).alias("__in_r")]
    return both.groupBy(*keys).agg(*aggs)


def _metric_flags(matched: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str,
                  tol: float) -> DataFrame:
    """One row per key and measure with its bad and one-side-null flags."""
    items = []
    for m in measures:
        a, b = F.col(f"m_{m}"), F.col(f"r_{m}")
        diff = F.abs(a.cast("double") - b.cast("double")) if dict(matched.dtypes)[f"m_{m}"].startswith("decimal") \
            else F.abs(a - b)
        items.append(F.struct(F.lit(f"{prefix}{m}").alias("subject"),
                              F.coalesce(diff > tol, F.lit(False)).alias("Bad"),
                              (a.isNull() != b.isNull()).alias("One_Null")))
    return matched.select(*keys, F.inline(F.array(*items)))


def _metric_report(stage: str, flags: DataFrame, keys: Sequence[str], subjects: Sequence[str]) -> DataFrame:
    counts = flags.groupBy("subject").agg(F.count(F.lit(1)).alias("n_total"), F.count_if("Bad").alias("n_bad"),
                                          F.count_if("One_Null").alias("n_null_mismatch"))
    examples = smallest_examples(flags.where("Bad"), list(keys), key_text(*keys))
    return build_report(stage, "metric_diff", counts, examples, subjects=subjects)


def _with_skipped(report: DataFrame, stage: str, prefix: str, expected: Sequence[str], done: Sequence[str]) -> DataFrame:
    """Adds a SKIP row for each measure that one of the two sides lacks."""
    rows = [(stage, "metric_diff", f"{prefix}{m}", None, None, None, 0, SKIP, []) for m in expected if m not in done]
    return _union([report, fixed_report(report.sparkSession, rows)]) if rows else report


def _given(fact: DataFrame, columns: dict[str, tuple[str, Column]]) -> list[Column]:
    """The aggregates whose source column the table has."""
    return [make.alias(name) for name, (source, make) in columns.items() if source in fact.columns]


def reconcile_bridge(bridge: DataFrame, rebuild: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    present = [m for m in BRIDGE_COMPARED if m in bridge.columns and m in rebuild.columns]
    matched = _match_sides(bridge, rebuild, GRAIN, present)
    report = _metric_report("bridge", _metric_flags(matched, GRAIN, present, "bridge:", tol), GRAIN,
                            [f"bridge:{m}" for m in present])
    return _with_skipped(report, "bridge", "bridge:", BRIDGE_COMPARED, present)


def check_key_coverage(bridge: DataFrame, rebuild: DataFrame) -> DataFrame:
    matched = _match_sides(bridge, rebuild, GRAIN, [])
    cls = (F.when(F.col("__in_m") & F.col("__in_r"), F.lit("both"))
           .when(F.col("__in_m"), F.lit("mart_only")).otherwise(F.lit("raw_only")))
    keyed = matched.select(*GRAIN, cls.alias("subject"))
    spark = bridge.sparkSession
    classes = spark.createDataFrame([("both",), ("mart_only",), ("raw_only",)], "subject string")
    per_class = keyed.groupBy("subject").agg(F.count(F.lit(1)).alias("n_bad"))
    counts = (classes.join(per_class, "subject", "left")
              .select("subject", F.coalesce("n_bad", F.lit(0)).alias("n_bad")))
    # Three rows: the union's key count is their sum.
    counts = counts.withColumn("n_total", F.sum("n_bad").over(Window.partitionBy()))
    examples = smallest_examples(keyed.where(F.col("subject") != "both"), list(GRAIN), key_text(*GRAIN))
    return build_report("bridge", "key_coverage", counts, examples,
                        status=lambda t, b: F.lit(INFO))


# --------------------------------------------------------------------------
# Scorecard reconciliation (audit definitions)

SCORECARD_COMPARED = ("PO_Lines_Count", "PO_Units_Ordered_Year", "PO_Units_Received_Year", "PO_LT_Planned_Avg",
                      "PO_LT_Actual_Avg", "PO_Late_Count", "Invoices_Count", "Invoiced_Amount_Year",
                      "Payment_Delay_Days_Avg", "Invoices_Late_Count")


def scorecard_audit(fact_pos: DataFrame, fact_invoices: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """PO and invoice aggregates under the audit definitions: line counts,
    the PO-level late flag, and the stored payment delay and late flag."""
    po = marts.po_lines_with_year(fact_pos, calendar)
    mean = lambda c: F.avg(nan_to_null(c))
    po_a = po.groupBy("Supplier_ID", "Year").agg(*_given(fact_pos, {
        "PO_Lines_Count": ("PO_Line_ID", F.count("PO_Line_ID")),
        "PO_Units_Ordered_Year": ("Order_Qty", sum0(nan_to_null("Order_Qty"))),
        "PO_Units_Received_Year": ("Received_Qty", sum0(nan_to_null("Received_Qty"))),
        "PO_LT_Planned_Avg": ("Lead_Time_Days_Planned", mean("Lead_Time_Days_Planned")),
        "PO_LT_Actual_Avg": ("Lead_Time_Days_Actual", mean("Lead_Time_Days_Actual")),
        "PO_Late_Count": ("Is_Late_PO", F.sum(truthy_flag("Is_Late_PO")))}))
    inv = marts.invoice_lines_with_delay(fact_invoices, calendar)
    inv_a = inv.groupBy("Supplier_ID", "Year").agg(*_given(fact_invoices, {
        "Invoices_Count": ("Invoice_ID", F.countDistinct("Invoice_ID")),
        "Invoiced_Amount_Year": ("Invoiced_Amount", sum0("Invoiced_Amount")),
        "Payment_Delay_Days_Avg": ("Payment_Delay_Days", mean("Payment_Delay_Days")),
        "Invoices_Late_Count": ("Is_Invoice_Late", F.sum(truthy_flag("Is_Invoice_Late")))}))
    return po_a, inv_a


def _lookup(rows: DataFrame, audit: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    a = audit.select(*[F.col(k).alias(f"__a_{k}") for k in keys], *[F.col(m).alias(f"r_{m}") for m in measures])
    return rows.join(a, _null_safe_on(keys, "__a_"), "left").drop(*[f"__a_{k}" for k in keys])


def reconcile_scorecard(scorecard: DataFrame, po_audit: DataFrame, invoice_audit: DataFrame,
                        tol: float = TOLERANCE) -> DataFrame:
    keys = ["Supplier_ID", "Year"]
    po_m = [m for m in SCORECARD_COMPARED if m in po_audit.columns and m in scorecard.columns]
    inv_m = [m for m in SCORECARD_COMPARED if m in invoice_audit.columns and m in scorecard.columns]
    rows = scorecard.select(*keys, *[F.col(m).alias(f"m_{m}") for m in po_m + inv_m])
    rows = _lookup(_lookup(rows, po_audit, keys, po_m), invoice_audit, keys, inv_m)
    report = _metric_report("scorecard", _metric_flags(rows, keys, po_m + inv_m, "supplier:", tol), keys,
                            [f"supplier:{m}" for m in po_m + inv_m])
    return _with_skipped(report, "scorecard", "supplier:", SCORECARD_COMPARED, po_m + inv_m)


# --------------------------------------------------------------------------
# Lane reconciliation (audit definitions)

DC_COMPARED = ("Events_Count", "Units_Moved_Total", "Damage_Loss_Total", "Transit_Days_Avg", "Late_Share")


def lanes_audit(classified: DataFrame) -> DataFrame:
    """Lane aggregates where an unknown late flag counts as on time."""
    return classified.groupBy(*marts.LANE_KEYS).agg(
        F.count("event_id").alias("Events_Count"), sum0("units_moved").alias("Units_Moved_Total"),
        sum0("units_damaged").alias("Damage_Loss_Total"), F.avg("transit_days_actual").alias("Transit_Days_Avg"),
        F.avg(truthy_flag("__late_text")).alias("Late_Share"))


def reconcile_dc_flows(lanes: DataFrame, audit: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    keys = list(marts.LANE_KEYS)
    measures = [m for m in DC_COMPARED if m in lanes.columns and m in audit.columns]
    rows = lanes.select(*keys, *[F.col(m).alias(f"m_{m}") for m in measures])
    rows = _lookup(rows, audit, keys, measures)
    report = _metric_report("dc_flows", _metric_flags(rows, keys, measures, "dc:", tol), keys,
                            [f"dc:{m}" for m in measures])
    return _with_skipped(report, "dc_flows", "dc:", DC_COMPARED, measures)


# --------------------------------------------------------------------------
# Duplicate rows per raw table

def duplicate_rows_report(tables, names: Sequence[str] = tuple(NATURAL_KEYS)) -> DataFrame:
    """Rows, exact repeated rows and repeated natural keys per table.

    Grouping treats nulls as equal and NaN as equal to NaN, as required.
    Each table is read and shuffled once, by its natural key: equal rows and equal keys
    both lie together then.  Such a key names a row, so no partition gets many.
    """
    spark = tables.spark
    parts = []
    for name in names:
        df = tables[name]
        keys = NATURAL_KEYS[name]
        # One chain per table: distinct rows with their multiplicity, then
        # per key the rows and distinct rows it holds, then the totals.
        per_key = (df.repartition(*keys).groupBy(*df.columns).count()
                   .groupBy(*keys).agg(F.sum("count").alias("__rows"), F.count(F.lit(1)).alias("__distinct")))
        parts.append(per_key.agg(sum0("__rows").alias("Rows"), sum0("__distinct").alias("__dr"),
                                 F.count(F.lit(1)).alias("__dk")).withColumn("Table", F.lit(name)))
    out = _union(parts)
    key_text_map = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(",".join(NATURAL_KEYS[n])))])
    return out.select("Table", F.col("Rows").cast("long").alias("Rows"),
                      (F.col("Rows") - F.coalesce(F.col("__dr"), F.lit(0))).cast("long").alias("Repeated_Rows"),
                      key_text_map[F.col("Table")].alias("Key_Columns"),
                      (F.col("Rows") - F.coalesce(F.col("__dk"), F.lit(0))).cast("long").alias("Repeated_Keys"))

