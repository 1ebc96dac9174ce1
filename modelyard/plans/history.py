"""Jobs on past states: applications with validity times, and a customer's earlier applications as known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators.ordering import running_totals
from modelyard.session import materialize
from modelyard.sources.merge import HistoryTable
from modelyard.tables import APPLICATION_COLUMNS, CURRENT_APPLICATIONS_SQL, CURRENT_ORDER_COLUMNS, current_order, read_table

TRACKED = ("status", "amount", "target")
# Amounts are summed exactly, so that a corrected one can be taken out again.
_AMOUNT = "decimal(38,10)"
_DAY = 86_400_000_000


def application_history_table(spark: SparkSession, root: str, columns: list[str]) -> HistoryTable:
    """The application history kept under ``root``, for loads with the given columns."""
    return HistoryTable(spark, root, "app_id", TRACKED, current_order(columns))


def customer_features(loads: DataFrame) -> DataFrame:
    """What was known of a customer's other applications when each application was created.

    One row per current application: n_prior, n_prior_declined, n_prior_bad, mean_prior_amount, days_since_prior.
    Another application counts if it was created earlier and loaded by then, with the state of its latest load at that
    time; later corrections never count.

    Every load is an event on its customer's time line that takes out the application's earlier state and puts in the new
    one, so the features are running totals, and no application is joined with all others of its customer.  Only
    applications whose loads disagree on customer or creation time are joined with those that come after them.
    """
    app = Window.partitionBy("app_id")
    micros = {c: F.unix_micros(F.col(c)) for c in ("created_at", "loaded_at")}
    rows = loads.withColumn("_rn", F.row_number().over(app.orderBy(*current_order(loads.columns)))).select(
        "app_id", "customer_id", F.col("_rn").alias("rn"), micros["created_at"].alias("created"),
        F.greatest(micros["loaded_at"], micros["created_at"] + 1).alias("at"),
        F.struct(F.col("_rn").alias("rn"), (F.coalesce("status", F.lit("")) == "declined").cast("long").alias("declined"),
                 (F.coalesce("target", F.lit(0)) == 1).cast("long").alias("bad"), F.col("amount").cast(_AMOUNT).alias("amount"),
                 micros["created_at"].alias("created")).alias("state"))
    steady = (F.min("created").over(app) == F.max("created").over(app)) & (F.min("customer_id").over(app) == F.max("customer_id").over(app))
    rows = materialize(rows.withColumn("steady", steady))
    current = rows.filter("rn = 1").select("app_id", "customer_id", F.col("created").alias("at"))

    # The load that counts after each event is the first by rule among those that have arrived.
    so_far = app.orderBy("at", "rn")
    states = rows.filter("steady").withColumn("now", F.min("state").over(so_far)).withColumn("before", F.lag("now").over(so_far))
    measures = ["declined", "bad", "amount"]
    events = states.select("customer_id", "at", F.lit(0).alias("asks"), "app_id", "rn", "created",
                           F.when(F.col("before").isNull(), 1).otherwise(0).cast("long").alias("n"),
                           *[(F.col(f"now.{m}") - F.coalesce(F.col(f"before.{m}"), F.lit(0))).alias(m) for m in measures])
    asks = current.select("customer_id", "at", F.lit(1).alias("asks"), "app_id", F.lit(0).alias("rn"), F.lit(None).cast("long").alias("created"),
                          *[F.lit(0).cast("long").alias(m) for m in ("n", "declined", "bad")], F.lit(0).cast(_AMOUNT).alias("amount"))
    known = running_totals(events.unionByName(asks), ["at", "asks", "app_id", "rn"], ["n", *measures], by=["customer_id"], prefix="sum_",
                           maxima=["created"]).filter("asks = 1")

    later = current.select(F.col("app_id").alias("_app"), F.col("customer_id").alias("_customer"), F.col("at").alias("_asked"))
    others = (rows.filter("not steady").join(later, (F.col("customer_id") == F.col("_customer")) & (F.col("app_id") != F.col("_app"))
                                             & (F.col("at") <= F.col("_asked")))
              .groupBy("_app", "app_id").agg(F.min("state").alias("s"))
              .groupBy(F.col("_app").alias("app_id")).agg(F.count(F.lit(1)).alias("more_n"), F.max("s.created").alias("more_created"),
                                                          *[F.sum(f"s.{m}").alias(f"more_{m}") for m in measures]))

    def total(name: str) -> Column:
        return F.col(f"sum_{name}") + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    since = F.floor((F.col("at") - F.greatest("sum_created", "more_created")) / F.lit(_DAY)).cast("int")
    return known.join(others, "app_id", "left").select(
        "app_id", total("n").alias("n_prior"), total("declined").alias("n_prior_declined"), total("bad").alias("n_prior_bad"),
        F.when(total("n") > 0, total("amount").cast("double") / total("n")).alias("mean_prior_amount"), since.alias("days_since_prior"))


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return customer_features(read_table(spark, sf_dir, "applications"))


# Reference SQL (DuckDB dialect) stating what the jobs return; tests compare the two.
_RULE = ", ".join(["x.loaded_at DESC NULLS LAST", "x.amount DESC NULLS LAST", "x.status ASC NULLS LAST",
                   *[f"x.{c} ASC NULLS LAST" for c in APPLICATION_COLUMNS if c not in CURRENT_ORDER_COLUMNS]])

APPLICATION_HISTORY_SQL = f"""
WITH loads AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id, loaded_at ORDER BY {_RULE}) AS rn FROM applications x)
               WHERE rn = 1),
     compared AS (SELECT *, row_number() OVER w AS n, lag(struct_pack(a := status, b := amount, c := target)) OVER w AS before
                  FROM loads WINDOW w AS (PARTITION BY app_id ORDER BY loaded_at)),
     opened AS (SELECT * FROM compared WHERE n = 1 OR struct_pack(a := status, b := amount, c := target) IS DISTINCT FROM before)
SELECT app_id, row_number() OVER w AS version, status, amount, target, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY app_id ORDER BY loaded_at)
"""

CUSTOMER_HISTORY_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
     known AS (SELECT a.app_id AS asking, x.*, row_number() OVER (PARTITION BY a.app_id, x.app_id ORDER BY {_RULE}) AS rn
               FROM cur a JOIN applications x ON x.customer_id = a.customer_id AND x.app_id <> a.app_id
                                             AND x.created_at < a.created_at AND x.loaded_at <= a.created_at)
SELECT a.app_id, count(k.asking) AS n_prior, count(k.asking) FILTER (k.status = 'declined') AS n_prior_declined,
       count(k.asking) FILTER (k.target = 1) AS n_prior_bad, avg(k.amount) AS mean_prior_amount,
       CAST(floor((epoch_us(any_value(a.created_at)) - epoch_us(max(k.created_at))) / 86400000000) AS INT) AS days_since_prior
FROM cur a LEFT JOIN (SELECT * FROM known WHERE rn = 1) k ON k.asking = a.app_id
GROUP BY a.app_id
"""
