"""Writes tiny star-schema tables (made up for tests) into a folder."""

import datetime as dt

SCHEMAS = {
    "dim_date": "Date_ID long, Date date, Year int, MonthNumber int, YearMonth string, Day_Name string",
    "dim_product": ("Product_ID long, Product_Name string, Brand string, Category string, Subcategory string, "
                    "Price_Band string, Lifecycle_Flag string, ABC_Class string, XYZ_Class string"),
    "dim_store": ("Store_ID long, Store_Name string, Store_Type string, Country string, Region string, "
                  "Is_Store double, Is_DC double"),
    "dim_supplier": ("Supplier_ID long, Supplier_Name string, Supplier_Category string, Region string, "
                     "Country string, Reliability_Score double, Contract_Type string"),
    "dim_channel": "Channel_ID long, Channel_Name string",
    "dim_currency": "Currency_ID long, Currency_Code string",
    "fact_sales": ("Sales_Line_ID long, Date_ID long, Product_ID long, Store_ID long, Channel_ID long, "
                   "Currency_ID long, Units_Sold double, Net_Sales decimal(18,2), Gross_Profit decimal(18,2)"),
    "fact_returns": ("Return_ID long, Date_ID long, Date_ID_Return long, Product_ID long, Store_ID long, "
                     "Channel_ID long, Currency_ID long, Return_Qty double, Return_Reason string"),
    "fact_inventory_snapshot": ("Date_ID long, Product_ID long, Store_ID long, Stock_Begin double, Units_Sold double, "
                                "Units_Replenished double, Units_Shrinkage double, Units_Returned_Resellable double, "
                                "Stock_End double"),
    "fact_purchase_orders": ("PO_ID long, PO_Line_ID long, Supplier_ID long, Product_ID long, Store_ID long, "
                             "Currency_ID long, Date_ID_PO long, Date_ID_ExpectedArrival long, "
                             "Date_ID_ActualArrival long, Order_Qty double, Received_Qty double, "
                             "Lead_Time_Days_Planned double, Lead_Time_Days_Actual double, Is_Late string, "
                             "Is_Late_PO string"),
    "fact_supplier_invoices": ("Invoice_ID long, Supplier_ID long, PO_ID long, PO_Line_ID long, Currency_ID long, "
                               "Date_ID_Invoice long, Date_ID_Due long, Date_ID_Paid long, "
                               "Invoiced_Amount decimal(18,2), Payment_Delay_Days double, Is_Invoice_Late string"),
    "fact_logistics_events": ("event_id long, date_id_event long, from_store_id long, to_store_id long, "
                              "product_id long, supplier_id long, channel_id long, units_moved string, "
                              "units_planned string, units_damaged string, transit_days_actual string, "
                              "transit_days_planned string, is_late string, recorded_at timestamp_ntz"),
}


def calendar_rows(start: dt.date, days: int):
    rows = [(-1, None, None, None, None, "Unknown")]
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append((int(d.strftime("%Y%m%d")), d, d.year, d.month, d.strftime("%Y%m"), d.strftime("%A")))
    return rows


def write_star(spark, folder, **tables):
    """Write every star table to ``folder``; tables not given are empty,
    except the calendar, which defaults to 2024-2025."""
    tables.setdefault("dim_date", calendar_rows(dt.date(2024, 1, 1), 731))
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
