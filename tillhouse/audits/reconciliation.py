"""Reconciliation checks that detect revenue lost or reattributed by the dimensional model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import as_money
from tillhouse.incremental.fact import with_delivered_sales
from tillhouse.marts import customers, periods, products, stores, suppliers
from tillhouse.operators.stacking import union_with_labels
from tillhouse.operators.totals import global_aggregate
from tillhouse.store import Store
from tillhouse.warehouse.fact import FACT
from tillhouse.warehouse.staging import STAGING

# Report sections that count every sale exactly once.
ADDITIVE_SECTIONS = {
    "revenue_by_category": products.MART,
    "avg_check_per_customer": customers.MART,
    "monthly_trend": periods.MART,
    "yearly_trend": periods.MART,
    "sales_geo_by_city": stores.MART,
    "avg_check_per_store": stores.MART,
    "revenue_mix_by_supplier_country": suppliers.MART,
}


def reconcile(store: Store, sales_df: DataFrame) -> DataFrame:
    """Compare staging, fact and additive report section totals with the source ``sales_df``.

    Returns one row per layer. A mismatch sets ``ok = false`` and doesn't fail the job. Sales
    delivered since the last rebuild are included in both the source and staging totals.
    """
    sales_df, staged_df = (
        with_delivered_sales(store, df) for df in (sales_df, store.read(STAGING))
    )
    totals_by_layer = {
        STAGING.name: _aggregate_totals(staged_df, "sale_total_price", "1"),
        FACT.name: _aggregate_totals(store.read(FACT), "total_price", "1"),
    }
    for section, mart in ADDITIVE_SECTIONS.items():
        section_df = store.read(mart.table).filter(F.col("report_section") == section)
        orders_sql = "order_count" if "order_count" in mart.table.columns else None
        totals_by_layer[section] = _aggregate_totals(
            section_df, mart.revenue_column, orders_sql
        )

    source_totals = global_aggregate(
        sales_df,
        F.expr(
            "struct(coalesce(sum(sale_total_price), 0) AS revenue, count(*) AS orders)"
        ),
    )
    return (
        union_with_labels("layer", totals_by_layer)
        .withColumn("sold", source_totals)
        .withColumn("revenue_gap", F.expr("revenue - sold.revenue"))
        .select(
            "layer",
            "row_count",
            as_money("revenue"),
            "order_count",
            as_money("revenue_gap"),
            F.expr(
                "revenue_gap = 0 AND coalesce(order_count = sold.orders, true) AS ok"
            ),
        )
    )


def compare_supplier_attribution(sales_df: DataFrame) -> DataFrame:
    """Compare each supplier's actual revenue with that under the one-supplier-per-product model.

    The gaps sum to zero because the model only reattributes revenue between suppliers.
    """
    actual_df = sales_df.groupBy("product_name", "supplier_name").agg(
        F.sum("sale_total_price").alias("revenue")
    )
    modelled_df = actual_df.groupBy("product_name").agg(
        F.min("supplier_name").alias("supplier_name"), F.sum("revenue").alias("revenue")
    )
    money_columns = ("revenue_as_sold", "revenue_as_modelled", "revenue_gap")
    return (
        union_with_labels("view", {"sold": actual_df, "modelled": modelled_df})
        .groupBy("supplier_name")
        .agg(
            F.expr("count_if(view = 'modelled') AS product_count"),
            F.expr("sum(IF(view = 'sold', revenue, 0)) AS revenue_as_sold"),
            F.expr("sum(IF(view = 'modelled', revenue, 0)) AS revenue_as_modelled"),
        )
        .withColumn("revenue_gap", F.expr("revenue_as_modelled - revenue_as_sold"))
        .select(
            "supplier_name",
            "product_count",
            *[as_money(name) for name in money_columns],
        )
    )


def _aggregate_totals(
    df: DataFrame, revenue_column: str, orders_sql: str | None
) -> DataFrame:
    order_count_sql = (
        f"coalesce(sum({orders_sql}), 0)" if orders_sql else "CAST(NULL AS bigint)"
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"coalesce(sum({revenue_column}), 0) AS revenue",
        f"{order_count_sql} AS order_count",
    )
