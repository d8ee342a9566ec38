"""Reports on observations alone: survival per template, and telescopes used twice at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlog.functions.time import from_micros, micros
from nightlog.operators.scans import Scan, run_split

#: A telescope's time is cut into stretches of a day where it has very many observations.
_DAY = 86_400_000_000


def time_to_failure(obs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """The share of each template's runs that last longer than a given time without failing.

    This is the Kaplan-Meier estimate: a run that was aborted or ended normally counts as at risk
    until then and as unknown afterwards. One row per template and duration at which a run
    failed. Runs without a duration, or with a negative one, are left out.
    """
    # a struct, so that a missing template is a group of its own in every join
    group = F.struct("instrument", "period", F.col("TPL_ID").alias("tpl_id")).alias("template")
    known = obs.where((F.col("SECONDS") >= 0) & ~F.isnan("SECONDS"))
    at_once = known.groupBy(group, F.col("SECONDS").alias("seconds")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("ERROR", F.lit(False))).alias("n_failed"))

    def build(df: DataFrame, hot: bool) -> DataFrame:
        chunk = F.floor("seconds")
        back = Scan(["template"], [F.desc("seconds")], F.struct(-F.col("seconds")), -chunk if hot else None)
        df = back.running_sum(back.with_chunk(df), "n", "n_at_risk").where(F.col("n_failed") > 0)
        # where all that are left fail, nothing follows, so that row adds nothing to later ones
        lasts = F.when(F.col("n_failed") < F.col("n_at_risk"), F.log(1 - F.col("n_failed") / F.col("n_at_risk")))
        forth = Scan(["template"], [F.col("seconds")], F.struct("seconds"), chunk if hot else None)
        return forth.running_sum(forth.with_chunk(df.withColumn("_log", F.coalesce(lasts, F.lit(0.0)))), "_log", "_sum")

    survival = F.when(F.col("n_failed") == F.col("n_at_risk"), 0.0).otherwise(F.exp("_sum"))
    return run_split(at_once, ["template"], build, hot_rows).select(
        "template.*", "seconds", "n_at_risk", "n_failed", survival.alias("survival"))


def telescope_conflicts(obs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Stretches of time in which at least two observations use the same telescope at every moment.

    An observation uses its telescope from START up to but not including END; without a
    telescope or a positive duration it is left out. Counting starts and ends in order of time
    gives the stretches and numbers them. An observation then finds the numbers of its stretches
    at its own start and end, so no two observations are compared.
    """
    use = obs.select("instrument", "trace_id", "period", F.col("TEL").alias("tel"), micros("START").alias("start"), micros("END").alias("end"))
    use = use.where(F.col("tel").isNotNull() & (F.col("end") > F.col("start")))
    group = ["period", "tel"]
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    moments = use.select(*group, changes.alias("c")).groupBy(*group, "c.at").agg(F.sum("c.by").alias("by"))

    def build(df: DataFrame, hot: bool) -> DataFrame:
        scan = Scan(group, [F.col("at")], F.struct("at"), F.floor(F.col("at") / _DAY) if hot else None)
        df = scan.running_sum(scan.with_chunk(df), "by", "level")
        df = scan.previous(df, ["level"])
        before, now = F.coalesce(F.col("_prev_level") >= 2, F.lit(False)), F.col("level") >= 2
        df = df.withColumn("opens", (now & ~before).cast("int")).withColumn("closes", (before & ~now).cast("int"))
        return scan.running_sum(scan.running_sum(df, "opens", "opened"), "closes", "closed")

    levels = run_split(moments, group, build, hot_rows).select(*group, "at", "level", "opens", "closes", "opened", "closed")
    stretches = levels.where((F.col("level") >= 2) | (F.col("closes") == 1)).groupBy(*group, F.col("opened").alias("no")).agg(
        F.min("at").alias("from"), F.max("at").alias("to"), F.max("level").cast("int").alias("most_at_once"))

    def counted(time: str, count: Column) -> DataFrame:
        return levels.select(*group, F.col("at").alias(time), count.alias(f"_{time}"))

    first, last = F.col("closed") + 1, F.col("opened") - F.col("opens")
    members = use.join(counted("start", first), [*group, "start"]).join(counted("end", last), [*group, "end"])
    members = members.where(F.col("_end") >= F.col("_start")).select(
        *group, F.explode(F.sequence("_start", "_end")).alias("no"), F.struct("start", "instrument", "trace_id").alias("o"))
    who = members.groupBy(*group, "no").agg(F.sort_array(F.collect_list("o")).alias("o"))
    return stretches.join(who, [*group, "no"]).select(
        *group, from_micros("from").alias("from_ts"), from_micros("to").alias("to_ts"),
        F.transform("o", lambda o: F.struct(o["instrument"].alias("instrument"), o["trace_id"].alias("trace_id"))).alias("observations"),
        "most_at_once")
