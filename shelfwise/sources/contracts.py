"""Column contracts of the mart jobs and resolution of drifting column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

# Input columns each mart job needs, by table.  A job must not start while
# any of them is missing.
JOB_REQUIREMENTS: dict[str, dict[str, tuple[str, ...]]] = {
    "bridge_mart": {
        "dim_date": ("Date_ID", "Year", "MonthNumber"),
        "dim_product": ("Product_ID", "Brand", "Category", "Subcategory", "Price_Band", "Lifecycle_Flag"),
        "dim_store": ("Store_ID", "Store_Type", "Country", "Region"),
        "fact_sales": ("Date_ID", "Product_ID", "Store_ID", "Units_Sold", "Net_Sales", "Gross_Profit"),
        "fact_returns": ("Date_ID_Return", "Product_ID", "Store_ID", "Return_Qty"),
        "fact_inventory_snapshot": ("Date_ID", "Product_ID", "Store_ID", "Units_Replenished",
                                    "Units_Shrinkage", "Stock_End"),
        "fact_purchase_orders": ("Date_ID_ActualArrival", "Product_ID", "Store_ID", "Order_Qty",
                                 "Received_Qty", "Lead_Time_Days_Actual"),
    },
    "supplier_scorecard": {
        "dim_date": ("Date_ID", "Year", "Date"),
        "dim_supplier": ("Supplier_ID", "Supplier_Name", "Supplier_Category", "Region", "Country",
                         "Reliability_Score", "Contract_Type"),
        "fact_purchase_orders": ("Supplier_ID", "Date_ID_PO", "PO_ID", "Order_Qty", "Received_Qty",
                                 "Lead_Time_Days_Planned", "Lead_Time_Days_Actual", "Is_Late"),
        "fact_supplier_invoices": ("Supplier_ID", "Date_ID_Invoice", "Invoice_ID", "Invoiced_Amount",
                                   "Date_ID_Due", "Date_ID_Paid"),
    },
    "dc_flows_mart": {
        "dim_date": ("Date_ID", "Year", "MonthNumber"),
        "dim_store": ("Store_ID", "Is_Store", "Is_DC"),
        "fact_logistics_events": ("date_id_event", "from_store_id", "to_store_id"),
    },
    "inventory_mart": {
        "dim_date": ("Date_ID", "Year", "MonthNumber"),
        "fact_inventory_snapshot": ("Date_ID", "Product_ID", "Store_ID", "Stock_Begin", "Units_Sold",
                                    "Units_Replenished", "Units_Shrinkage", "Units_Returned_Resellable",
                                    "Stock_End"),
    },
}


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a job requires."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df``, compared exactly (case included), sorted."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: Sequence[str], table: str = "input") -> DataFrame:
    """Fail naming every missing column; otherwise project to ``required``."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df.select(*required)


def check_job_inputs(job: str, tables) -> None:
    """Raise naming every missing column of every input table of ``job``."""
    problems = []
    for table, required in JOB_REQUIREMENTS[job].items():
        missing = missing_columns(tables[table], required)
        if missing:
            problems.append(f"{table}: {', '.join(missing)}")
    if problems:
        raise MissingColumnsError(f"{job} cannot run; missing columns -- " + "; ".join(problems))


def resolve_column(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """Actual column name for a role: the first candidate present wins.

    Within a candidate an exact-case match is preferred over a
    case-insensitive one.  Returns None when no candidate is present.
    """
    for cand in candidates:
        if cand in columns:
            return cand
        for actual in columns:
            if actual.lower() == cand.lower():
                return actual
    return None


def required_columns_report(spark, tables, jobs: Sequence[str] | None = None):
    """One row per (job, input table): the required columns the table lacks
    (exact case, sorted) and PASS/FAIL.  Only schemas are inspected."""
    rows = []
    for job in jobs or JOB_REQUIREMENTS:
        for table, required in JOB_REQUIREMENTS[job].items():
            missing = missing_columns(tables[table], required)
            rows.append((job, table, missing, "FAIL" if missing else "PASS"))
    return spark.createDataFrame(rows, "Job string, Table string, Missing_Columns array<string>, Status string")


def conform_columns(df: DataFrame, roles: Mapping[str, Sequence[str]],
                    defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto role columns, each taken from the first of its
    accepted source names that is present (any case).

    A role with no present name takes its default from ``defaults`` (a
    literal, typed by the caller's cast later) or is left out when it has
    none.  The choice is made per column, never per row.
    """
    from pyspark.sql import functions as F

    defaults = defaults or {}
    out = []
    for role, candidates in roles.items():
        src = resolve_column(df.columns, candidates)
        if src is not None:
            out.append(F.col(f"`{src}`").alias(role))
        elif role in defaults:
            out.append(F.lit(defaults[role]).alias(role))
    return df.select(*out)
