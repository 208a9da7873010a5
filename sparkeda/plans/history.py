"""Which insights held after each load month, and since when.

Adding months reads only their rows.  What earlier months contribute is kept:
how often each text value stood there, the co-moments of the numeric columns,
and the last month's insights.  Equal rows have equal load times, so repeated
rows are always found within a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkeda.functions.roles import categorical_columns, numeric_columns
from sparkeda.operators import cleaning, insights, running
from sparkeda.operators.moments import FIELDS, correlation_of_moments, merge_blocks, merged_moments, pair_moments
from sparkeda.plans.exports import TXN
from sparkeda.sources.tables import read_table
from sparkeda.sources.versions import Versions
from sparkeda.sources.workdir import run_folder, stored

HISTORY = ("month string, seq int, kind string, column_1 string, column_2 string, value string, direction string, "
           "score double, since string")
MONTHS = "month string, n_rows long"
WHAT = ["kind", "column_1", "column_2", "value", "direction"]
#: Stands for all months before the added ones, and sorts before them.
EARLIER = ""


def _so_far(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _every(months: DataFrame, items: list[Column]) -> DataFrame:
    """Each month with each of the items, which are structs of constants."""
    return months.select("month", "n_rows", F.inline(F.array(*items)))


def _correlations(blocks: DataFrame, months: DataFrame, names: list[str]) -> DataFrame:
    """Correlation of each pair up to each month, from blocks of single months."""
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(a).alias("column_1"), F.lit(names[j]).alias("column_2"))
             for i, a in enumerate(names) for j in range(i + 1, len(names))]
    own = blocks.select("month", "i", "j", F.struct(*FIELDS).alias("_b"))
    so_far = merge_blocks(F.collect_list("_b").over(_so_far("i", "j")))
    return (_every(months, pairs).join(own, ["month", "i", "j"], "left").withColumn("_m", so_far)
            .select("month", "i", "j", "column_1", "column_2", "_m.*").withColumn("correlation", correlation_of_moments()))


def _top_values(counts: DataFrame, months: DataFrame, names: list[str]) -> DataFrame:
    """Most frequent value of each text column up to each month, from counts of single months.

    Counts only grow, so the best of all running counts so far is the present one.
    """
    columns = [F.struct(F.lit(i).alias("i"), F.lit(n).alias("column_1")) for i, n in enumerate(names)]
    grown = counts.withColumn("n", F.sum("n").over(_so_far("i", "value")))
    best = grown.groupBy("month", "i").agg(running.best_value().alias("_best"))
    top = F.min("_best").over(_so_far("i"))
    return (_every(months, columns).join(best, ["month", "i"], "left").withColumn("_top", top)
            .select("month", "i", "column_1", F.col("_top.value").alias("top_value"), (-F.col("_top.less")).alias("top_count"), "n_rows"))


def _with_since(found: DataFrame, last: DataFrame) -> DataFrame:
    """Add the first month of the unbroken run that each insight stands in; ``last`` has the month before the added ones."""
    rows = stored(found.withColumn("since", F.col("month")).unionByName(last), "insights")
    months = rows.select("month").distinct().withColumn("_no", F.row_number().over(Window.orderBy("month")))
    run = F.col("_no") - F.row_number().over(Window.partitionBy(*WHAT).orderBy("_no"))
    return (rows.join(F.broadcast(months), "month").withColumn("_run", run)
            .withColumn("since", F.min("since").over(Window.partitionBy(*WHAT, "_run"))).drop("_no", "_run"))


def add_months(versions: Versions, table: DataFrame, loaded_at: str = "loaded_at") -> DataFrame:
    """Continue the history kept in ``versions`` with all later months of ``table``, and return all of it.

    Only rows loaded after the last month of the history are read, so add a
    month when it is complete.  Months may be added one by one or at once.
    """
    version = versions.latest()
    nums, cats = numeric_columns(table), categorical_columns(table)
    known = versions.read("months", MONTHS, version)
    last, n_before = known.agg(F.max("month"), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    if last:
        start = F.add_months(F.to_date(F.lit(f"{last}-01")), 1).cast(table.schema[loaded_at].dataType)
        table = table.where(F.col(loaded_at) >= start)
    month = F.date_format(loaded_at, "yyyy-MM")
    rows = stored(cleaning.drop_duplicates(table), "new-months")
    added = stored(rows.groupBy(month.alias("month")).agg(F.count("*").alias("n_rows")), "months")
    if added.isEmpty():
        return versions.read("insights", HISTORY, version)
    months = added.withColumn("n_rows", F.sum("n_rows").over(_so_far()) + F.lit(n_before))

    cells = [F.struct(F.lit(i).alias("i"), F.lit(n).alias("column"), F.col(n).alias("value")) for i, n in enumerate(cats)]
    values = stored(rows.select(month.alias("month"), F.inline(F.array(*cells))).where("value is not null")
                    .groupBy("month", "i", "column", "value").agg(F.count("*").alias("n")), "month-values")
    blocks = stored(merged_moments(pair_moments(rows, nums, month), ("group", "i", "j")).withColumnRenamed("group", "month"),
                    "month-moments")
    earlier_values = running.merged_values(versions.read("values", running.VALUES, version))
    earlier_blocks = merged_moments(versions.read("pairs", running.PAIRS, version))
    first = F.lit(EARLIER).alias("month")
    all_months = months.union(rows.sparkSession.createDataFrame([(EARLIER, n_before)], MONTHS))
    pairs = _correlations(blocks.unionByName(earlier_blocks.select(first, "*")), all_months, nums)
    tops = _top_values(values.unionByName(earlier_values.select(first, "*")), all_months, cats)
    later = F.col("month") != EARLIER
    found = insights.pair_insights_from(pairs.where(later), ["month"]).unionByName(
        insights.category_insights_from(tops.where(later), ["month"]))
    numbered = insights.number_insights(found, ["month"], fallback=months.select("month")).drop("message")
    before = versions.read("insights", HISTORY, version).where(F.col("month") == F.lit(last))
    history = _with_since(numbered, before).where(F.lit(True) if last is None else F.col("month") > last)

    names = F.array(*[F.lit(n) for n in nums])
    same = lambda df: df
    versions.add(version, "months", added, same)
    versions.add(version, "values", running.merged_values(values.drop("month")), running.merged_values)
    versions.add(version, "pairs", merged_moments(blocks.drop("month")).select(
        names[F.col("i")].alias("column_1"), names[F.col("j")].alias("column_2"), "*"), running.merged_pairs)
    versions.add(version, "insights", history.select(*[c.split()[0] for c in HISTORY.split(", ")]), same)
    versions.publish(version, version.number + 1)
    return versions.read("insights", HISTORY, version)


def txn_insight_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insights of the transaction export after each load month, and the month since which each holds."""
    versions = Versions(spark, out_dir or run_folder(spark, "insight-history"))
    return add_months(versions, read_table(spark, tables_dir, TXN))
