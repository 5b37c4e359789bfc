"""What the shop knows about its customers: the countries they bought from, and how good they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import line_revenue, money

SCORES = 5


def _number_runs(rows: DataFrame, group: list[str], order: list[str], country: str, name: str) -> DataFrame:
    """Number the runs of rows that name one country, from 1, apart from case and outer spaces."""
    along = Window.partitionBy(*group).orderBy(*order)
    rows = rows.withColumn("_country", F.coalesce(F.lower(F.trim(country)), F.lit("")))
    rows = rows.withColumn("_starts", F.when(F.col("_country") == F.lag("_country").over(along), 0).otherwise(1))
    running = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum("_starts").over(running).cast("int"))


def country_history(lines: DataFrame) -> DataFrame:
    """Per customer, the periods in which all purchases came from one country, in order of time.

    ``lines`` are clean lines. A period lasts until the next begins; a country left and visited again gets a new
    period. Lines shrink to one row per run of equal countries within a day first, so that the
    window over a whole customer sees about a row per day of the busiest one.
    """
    order = ["InvoiceDate", "src_file", "src_line"]
    lines = lines.withColumn("day", F.to_date("InvoiceDate"))
    runs = (
        _number_runs(lines, ["CustomerID", "day"], order, "Country", "run")
        .groupBy("CustomerID", "day", "run")
        .agg(
            F.min(F.struct(*order, "Country")).alias("first"),
            F.count(F.lit(1)).alias("sales"),
            F.sum(line_revenue("Quantity", "UnitPrice")).alias("revenue"),
        )
    )
    periods = (
        _number_runs(runs, ["CustomerID"], ["first"], "first.Country", "period_no")
        .groupBy(F.col("CustomerID").alias("customer_id"), "period_no")
        .agg(F.min("first").alias("first"), F.sum("sales").alias("num_sales"), money(F.sum("revenue")).alias("total_revenue"))
    )
    following = Window.partitionBy("customer_id").orderBy("period_no")
    return periods.select(
        "customer_id",
        "period_no",
        F.col("first.Country").alias("country"),
        F.col("first.InvoiceDate").alias("valid_from"),
        F.lead("first.InvoiceDate").over(following).alias("valid_to"),
        "num_sales",
        "total_revenue",
    )


def customer_values(fact: DataFrame) -> DataFrame:
    """Per customer, the last purchase, the number of invoices and the revenue in cents.

    Facts shrink to one row per invoice first, which counts distinct invoices without a set per customer.
    """
    invoices = fact.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_purchase"), F.sum(line_revenue("quantity", "unit_price")).alias("revenue")
    )
    return invoices.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice_no").alias("invoices"),
        F.round(F.sum("revenue"), 2).alias("revenue"),
    )


def _measures() -> dict[str, tuple[Column, Column]]:
    """Every scored value as a number, and a coarse number that never falls as the value rises."""
    moment = F.date_format("last_purchase", "yyyyMMddHHmmssSSSSSS").cast("decimal(38,2)")
    day = F.date_format("last_purchase", "yyyyMMdd").cast("long")
    return {
        "recency": (moment, day),
        "frequency": (F.col("invoices").cast("decimal(38,2)"), F.col("invoices")),
        "revenue": (F.col("revenue").cast("decimal(38,2)"), F.floor(F.log1p(F.col("revenue").cast("double")) * 100)),
    }


def _score_limits(customers: DataFrame) -> dict[str, list]:
    """Per measure, the values above which the scores 2 to 5 begin.

    The limit of score s + 1 is the value at place s / 5 of all customers. Customers are counted per
    value; values are ranked within days, or within one per cent of revenue, and these ranges among each other. So no task
    sorts all customers, and only the few limits reach the driver.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), value.alias("value"), coarse.alias("range")) for m, (value, coarse) in _measures().items()])
    )
    values = customers.select(stacked.alias("m")).groupBy("m.measure", "m.range", "m.value").agg(F.count(F.lit(1)).alias("customers"))
    among = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        values.groupBy("measure", "range")
        .agg(F.sum("customers").alias("in_range"))
        .withColumn("before", F.coalesce(F.sum("in_range").over(among), F.lit(0)))
        .withColumn("everyone", F.sum("in_range").over(Window.partitionBy("measure")))
    )
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("lower", F.coalesce(F.sum("customers").over(within), F.lit(0))).join(ranges, ["measure", "range"])
    lower = F.col("before") + F.col("lower")
    step = F.explode(F.sequence(F.lit(1), F.lit(SCORES - 1))).alias("step")
    place = F.ceil(F.col("step") * F.col("everyone") / SCORES)
    limits = (
        ranked.select("measure", "value", "customers", "everyone", lower.alias("lower"), step)
        .where((F.col("lower") < place) & (place <= F.col("lower") + F.col("customers")))
        .select("measure", "value")
    )
    found: dict[str, list] = {measure: [] for measure in _measures()}
    for row in limits.collect():
        found[row["measure"]].append(row["value"])
    return found


def customer_segments(customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much every customer bought.

    ``customers`` are those of :func:`customer_values`, stored, because they are read twice. A score is 1 plus the
    whole part of five times the share of customers with a lower value, so equal values score alike.
    """
    limits = _score_limits(customers)

    def score(measure: str) -> Column:
        value = _measures()[measure][0]
        above = [F.when(value > F.lit(limit), 1).otherwise(0) for limit in limits[measure]]
        return reduce(lambda a, b: a + b, above, F.lit(1)).cast("int").alias(f"{measure}_score")

    return customers.select(
        "customer_id", "last_purchase", "invoices", F.col("revenue").cast("double").alias("revenue"), *map(score, limits)
    )
