"""Money-flow aggregate expressions over signed ledger amounts.

Positive amounts are inflows, negative amounts outflows; zero and NULL are
neither. Sums are exact decimals; Spark widens a sum of decimal(18,2) to
decimal(28,2), and each caller casts to the width its table declares.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontora.sources.schemas import MONEY, MONEY_TOTAL


def is_inflow(amount: Column) -> Column:
    return amount > 0


def is_outflow(amount: Column) -> Column:
    return amount < 0


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_where(amount: Column, cond: Column) -> Column:
    """Sum of amounts meeting ``cond``; 0 when none does."""
    return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0).cast(MONEY_TOTAL))


def net_sum(amount: Column) -> Column:
    """Sum of non-NULL amounts; NULL when all are NULL."""
    return F.sum(amount)


def flow_aggregates(amount: Column, count_type: str = "bigint", sum_type=MONEY_TOTAL,
                    names: tuple[str, str, str, str] = (
                        "inflow_count", "inflow_amount", "outflow_count", "outflow_amount"),
                    ) -> list[Column]:
    """Inflow and outflow counts and sums, cast to the caller's column types."""
    ic, ia, oc, oa = names
    return [
        count_where(is_inflow(amount)).cast(count_type).alias(ic),
        sum_where(amount, is_inflow(amount)).cast(sum_type).alias(ia),
        count_where(is_outflow(amount)).cast(count_type).alias(oc),
        sum_where(amount, is_outflow(amount)).cast(sum_type).alias(oa),
    ]


def fact_measures(amount: Column, is_atm: Column) -> list[Column]:
    """The six flow measures of the account facts (counts int, sums decimal(18,2))."""
    atm_out = is_outflow(amount) & is_atm
    return [
        count_where(is_inflow(amount)).cast("int").alias("InflowTransactionsQuantity"),
        sum_where(amount, is_inflow(amount)).cast(MONEY).alias("InflowAmount"),
        count_where(is_outflow(amount)).cast("int").alias("OutflowTransactionsQuantity"),
        sum_where(amount, is_outflow(amount)).cast(MONEY).alias("OutflowAmount"),
        count_where(atm_out).cast("int").alias("OutflowTransactionsQuantityATM"),
        sum_where(amount, atm_out).cast(MONEY).alias("OutflowAmountATM"),
    ]


FACT_MEASURE_COLUMNS = [
    "InflowTransactionsQuantity", "InflowAmount", "OutflowTransactionsQuantity",
    "OutflowAmount", "OutflowTransactionsQuantityATM", "OutflowAmountATM",
]
