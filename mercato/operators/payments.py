"""Payment reports: how orders are paid and which do not add up.

Payments were staged but feed no fact; these reports use the staged rows
directly, counting identical rows once (a payment file landed twice must not
double a payment).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.common import money_sum, pct, scalar


def payment_type_mix(staged_payments: DataFrame) -> DataFrame:
    """Rows, orders, value and mean installments per payment type."""
    rows = staged_payments.distinct()
    per = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("payment_value").alias("total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )
    grand = scalar(rows, F.sum("payment_value"))
    return per.select(
        "payment_type",
        "payments",
        "orders",
        "total_value",
        pct("total_value", grand).alias("value_share_pct"),
        "avg_installments",
    )


def payment_reconciliation(
    fact_orders: DataFrame, staged_payments: DataFrame, tolerance: Decimal | float | str = Decimal("0.01")
) -> DataFrame:
    """Orders whose payments differ from item value plus freight by more than ``tolerance``."""
    paid = (
        staged_payments.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("_paid"), F.count(F.lit(1)).alias("_rows"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    billed = (F.coalesce("total_order_value", zero) + F.coalesce("total_freight", zero)).cast("decimal(18,2)")
    paid_value = F.coalesce(F.col("_paid"), zero).cast("decimal(18,2)")
    out = fact_orders.select("order_id", "total_order_value", "total_freight").join(paid, "order_id", "left")
    out = out.select(
        "order_id",
        billed.alias("billed"),
        paid_value.alias("paid"),
        (paid_value - billed).cast("decimal(18,2)").alias("difference"),
        F.when(F.col("_rows").isNull(), "unpaid").otherwise("mismatch").alias("status"),
    )
    tol = F.lit(Decimal(str(tolerance))).cast("decimal(20,6)")
    return out.where(F.abs("difference") > tol)
