"""Alerts on prescriptions that ran out of supply, raised while claims stream in.

Claims arrive in the order of their load.  Each batch is added to a log of claim
versions, and the days that are over since the last batch are judged from it, for
the prescriptions on which something happens in these days.  A day is judged
once it is over, so alerts depend neither on how claims fall into batches nor on
restarts: a batch that is repeated rewrites only its own folders.

Time passes with the load times that arrive.  On days without claims,
``pass_time`` lets it pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adherex.functions import lit_date
from adherex.operators.refills import LAST_DAY
from adherex.sources.tables import REFILLS_SCHEMA
from adherex.streaming.ingest import _list_dirs

LAPSE_DAYS = 7
DAY_SECONDS = 86_400
# Fill day of versions that do not count; in days since 1970, as all days here.
NEVER = (LAST_DAY - dt.date(1970, 1, 1)).days

ALERTS = "rx_id string, supply_end date, alert_date date, patient_id string"
VERSIONS = "rx_id string, refill_id string, day int, loaded long, patient_id string, fill int, supply_end int, batch int"


def claim_versions(claims: DataFrame) -> DataFrame:
    """Refills rows as versions for the log: of a claim's loads on one day (UTC), the last."""
    counts = F.col("patient_id").isNotNull() & F.col("fill_date").isNotNull() & (F.col("days_supply") > 0)
    fill = F.when(counts, F.unix_date("fill_date")).otherwise(NEVER)
    end = F.when(counts, fill + F.least("days_supply", NEVER - fill)).otherwise(NEVER)
    day = F.floor(F.unix_seconds("loaded_at") / DAY_SECONDS).cast("int")
    version = F.struct("patient_id", fill.alias("fill"), end.alias("supply_end"))
    return (
        claims.groupBy("rx_id", "refill_id", day.alias("day"))
        .agg(F.unix_micros(F.max("loaded_at")).alias("loaded"), F.max_by(version, "loaded_at").alias("_v"))
        .select("rx_id", "refill_id", "day", "loaded", "_v.*")
    )


def due_alerts(versions: DataFrame, first: int, last: int, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Alerts due from day ``first`` to ``last``, from all versions of some prescriptions.

    A prescription's supply ends with the latest end over its claims, each taken
    by its last load so far, if it has a patient, a positive supply and a fill
    date that has come.  An alert is due on the first day ``lapse_days`` after
    that end, once per prescription and supply end: rx_id, supply_end,
    alert_date, patient_id (of the claim that ends last; of several, the one
    with the greatest id).  Later loads never change an alert, but one that
    moves the supply end can raise another.  A claim keeps its prescription.

    A prescription has at most a few hundred claims, so one row holds them.
    Between two changes its supply end stays the same, so only days with a
    change are looked at.
    """
    until = F.lead("day", 1, NEVER).over(Window.partitionBy("rx_id", "refill_id").orderBy("day"))
    claim = F.struct("_v.supply_end", "refill_id", "_v.patient_id", "_v.fill", F.col("day").alias("since"), until.alias("until"))
    per_rx = (
        versions.filter(F.col("day") <= last)
        .groupBy("rx_id", "refill_id", "day")
        .agg(F.max_by(F.struct("patient_id", "fill", "supply_end"), "loaded").alias("_v"))
        .select("rx_id", claim.alias("_claim"))
        .groupBy("rx_id")
        .agg(F.collect_list("_claim").alias("_claims"))
    )
    loads = F.transform("_claims", lambda c: c["since"])
    fills = F.transform("_claims", lambda c: F.greatest(c["since"], c["fill"]))
    changes = F.filter(F.array_sort(F.array_union(loads, fills)), lambda day: day <= last)
    spells = per_rx.withColumn("_days", changes).select("*", F.posexplode("_days").alias("_i", "_day"))
    day = F.col("_day")
    known = F.filter("_claims", lambda c: (c["since"] <= day) & (c["until"] > day) & (c["fill"] <= day))
    following = F.coalesce(F.get("_days", F.col("_i") + 1), F.lit(last + 1))
    alert = F.greatest(day, F.col("_latest.supply_end") + lapse_days)
    return (
        spells.select("rx_id", "_day", following.alias("_following"), F.array_max(known).alias("_latest"))
        .filter(F.col("_latest").isNotNull() & (alert < F.col("_following")))
        .groupBy("rx_id", "_latest.supply_end")
        .agg(F.min(alert).alias("alert_date"), F.min_by("_latest.patient_id", alert).alias("patient_id"))
        .filter(F.col("alert_date") >= first)
        .select("rx_id", F.date_from_unix_date("supply_end").alias("supply_end"), F.date_from_unix_date("alert_date").alias("alert_date"), "patient_id")
    )


def _last_day_over(log: DataFrame) -> int | None:
    """The last day that is over by the load times of the log.

    Rows loaded in the same second can fall into two batches; with a day's delay none is late.
    """
    latest = log.agg(F.max("loaded")).first()[0]
    return None if latest is None else latest // (DAY_SECONDS * 1_000_000) - 2


def raise_alerts(claims: DataFrame, root: str, batch_id: int, lapse_days: int = LAPSE_DAYS) -> None:
    """Log a batch of refills rows and write the alerts of the days that it ends to ``root/alerts``.

    Rows loaded on a day that was judged before come too late and are left out.
    Rows without rx_id only let time pass.
    """
    spark = claims.sparkSession
    stored = spark.read.schema(VERSIONS)
    judged = _last_day_over(stored.parquet(f"{root}/versions").filter(F.col("batch") < batch_id)) if batch_id else None
    versions = claim_versions(claims)
    if judged is not None:
        versions = versions.filter(F.col("day") > judged)
    versions.write.mode("overwrite").parquet(f"{root}/versions/batch={batch_id}")
    log = stored.parquet(f"{root}/versions").filter(F.col("batch") <= batch_id)
    over = _last_day_over(log)
    if over is None or (judged is not None and over <= judged):
        return
    log = log.filter(F.col("rx_id").isNotNull())
    if judged is None:
        first, log = -NEVER, log.repartition("rx_id")
    else:
        first = judged + 1
        happens = [F.col(day).between(first, over) for day in ("day", "fill")]
        happens.append((F.col("supply_end") + lapse_days).between(first, over))
        # Written, so that Spark knows its size: a small selection is applied where the log is read.
        path = f"{root}/work/batch={batch_id}"
        log.filter(happens[0] | happens[1] | happens[2]).select("rx_id").distinct().write.mode("overwrite").parquet(path)
        log = log.join(spark.read.schema("rx_id string").parquet(path), "rx_id", "left_semi")
    due_alerts(log, first, over, lapse_days).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")


def pass_time(spark: SparkSession, landing_dir: str, day: dt.date) -> None:
    """Land a row without a claim after which ``day`` and all days before it count as over."""
    after = dt.datetime.combine(day, dt.time(0, 0, 1)) + dt.timedelta(days=2)
    row = spark.range(1).select(
        *[
            (F.timestamp_seconds(F.lit(int(after.replace(tzinfo=dt.UTC).timestamp()))) if f.name == "loaded_at" else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in REFILLS_SCHEMA
        ]
    )
    row.write.mode("append").parquet(landing_dir)


def run_alerts(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    files_per_batch: int = 10,
    available_now: bool = True,
    interval: str = "1 minute",
    lapse_days: int = LAPSE_DAYS,
):
    """Raise alerts from the claim files landing in a folder, oldest first, into ``root/alerts``.

    The checkpoint beside the alerts records which files were read, so a
    restart neither loses nor repeats an alert.  With ``available_now`` the
    query ends once all landed files are read; else the caller owns it.
    """
    claims = spark.readStream.schema(REFILLS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = claims.writeStream.foreachBatch(
        lambda batch, batch_id: raise_alerts(batch, root, batch_id, lapse_days)
    ).option("checkpointLocation", f"{root}/_alerts_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return query


def raised_alerts(spark: SparkSession, root: str, until: dt.date | None = None) -> DataFrame:
    """Alerts written so far, up to and including the day ``until``."""
    folders = [f"{root}/alerts/{name}" for name in _list_dirs(spark, f"{root}/alerts")]
    alerts = spark.read.schema(ALERTS).parquet(*folders) if folders else spark.createDataFrame([], ALERTS)
    return alerts if until is None else alerts.filter(F.col("alert_date") <= lit_date(until))
