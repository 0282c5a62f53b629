"""Monthly account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.dates import month_start
from kontora.operators.ledger import distinct_transactions
from kontora.sources.reader import Source
from kontora.sources.schemas import MONEY


def statement_lines(ledger: DataFrame, account: DataFrame) -> DataFrame:
    """Every transaction as a numbered statement line with the balance before and after it.

    Totals per account and day give each day its opening balance and first line
    number; a window inside each day does the rest. An account that holds much of
    the ledger is thus spread over its days.
    """
    lines = distinct_transactions(ledger.select("ID", "AccountId", "TransactionDate", "Amount"))
    amount = F.coalesce("Amount", F.lit(0).cast(MONEY))
    days = lines.groupBy("AccountId", "TransactionDate").agg(F.sum(amount).alias("_total"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("AccountId").orderBy("TransactionDate").rowsBetween(Window.unboundedPreceding, -1)
    in_month = (Window.partitionBy("AccountId", month_start(F.col("TransactionDate"))).orderBy("TransactionDate")
                .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("AccountId", "TransactionDate", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_opening"),
                       F.coalesce(F.sum("_lines").over(in_month), F.lit(0)).alias("_first"))
    in_day = Window.partitionBy("AccountId", "TransactionDate").orderBy("ID")
    numbers = account.select(F.col("ID").alias("AccountId"), "AccountNumber")
    after = F.col("_opening") + F.col("_moved")
    return (lines.withColumn("_moved", F.sum(amount).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_line", F.row_number().over(in_day))
            .join(days, ["AccountId", "TransactionDate"]).join(numbers, "AccountId")
            .select(F.col("AccountId").alias("AccountID"), "AccountNumber",
                    month_start(F.col("TransactionDate")).alias("month_start"),
                    (F.col("_first") + F.col("_line")).cast("bigint").alias("line_number"), "ID", "TransactionDate", "Amount",
                    (after - amount).cast(MONEY).alias("balance_before"), after.cast(MONEY).alias("balance_after")))


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statements of all source accounts."""
    source = Source(spark, source_dir)
    return statement_lines(source.ledger, source.account)


ACCOUNT_STATEMENTS_SQL = """
WITH l AS (SELECT DISTINCT ID, AccountId, TransactionDate, Amount FROM account_details)
SELECT a.ID AS AccountID, a.AccountNumber, CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
  row_number() OVER (PARTITION BY a.ID, date_trunc('month', TransactionDate) ORDER BY TransactionDate, l.ID) AS line_number,
  l.ID, TransactionDate, Amount,
  CAST(sum(coalesce(Amount, 0)) OVER w - coalesce(Amount, 0) AS DECIMAL(18,2)) AS balance_before,
  CAST(sum(coalesce(Amount, 0)) OVER w AS DECIMAL(18,2)) AS balance_after
FROM l JOIN bank_account a ON a.ID = l.AccountId
WINDOW w AS (PARTITION BY a.ID ORDER BY TransactionDate, l.ID ROWS UNBOUNDED PRECEDING)
"""
