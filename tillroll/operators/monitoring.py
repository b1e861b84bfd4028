"""Run-log statistics: success rate, mean stage duration, status counts.

The run log is small (one row per stage run), but these are ordinary
aggregates and would scale the same way with a long history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, RetailRules


def run_success_rate(log: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """100 x successful rows / all rows; null for an empty log."""
    return log.agg(F.try_divide(F.lit(100.0) * F.count_if(F.col("status") == rules.status_success),
                                F.count(F.lit(1)).cast("double")).alias("success_pct"))


def stage_mean_duration(log: DataFrame) -> DataFrame:
    """Mean non-null seconds per stage."""
    return log.groupBy("camada").agg(F.avg("tempo_segundos").alias("mean_seconds"))


def run_status_counts(log: DataFrame) -> DataFrame:
    """Rows per status, most frequent first."""
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("runs")) \
        .orderBy(F.col("runs").desc(), F.col("status").asc_nulls_last())


def run_monitoring(log: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Per stage: runs, successes, failures, success rate, mean seconds, last run."""
    g = log.groupBy("camada").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == rules.status_success).alias("successes"),
        F.avg("tempo_segundos").alias("mean_seconds"),
        F.max("data_execucao").alias("last_run"),
    )
    return g.select("camada", "runs", "successes", (F.col("runs") - F.col("successes")).alias("failures"),
                    (F.lit(100.0) * F.col("successes") / F.col("runs")).alias("success_pct"),
                    "mean_seconds", "last_run")


def run_daily_health(log: DataFrame, rules: RetailRules = DEFAULT_RULES) -> DataFrame:
    """Per run date: did every stage succeed, how many failures and reruns, seconds and rows loaded.

    Rows appended twice are counted once.  A rerun is a second run of a stage (a retry or a second daily run)
    on the same date; ``completed`` holds when each of the stages has a
    successful run that date.
    """
    ok = F.col("status") == rules.status_success
    per_stage = log.distinct().groupBy(F.to_date("data_execucao").alias("run_date"), "camada").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(ok).alias("_ok"),
        F.sum(F.when(ok, F.col("tempo_segundos"))).alias("_secs"),
        F.max(F.when(ok, F.col("registros_processados"))).alias("_rows"),
    )
    stages = F.array(*[F.lit(x) for x in rules.stages])
    day = per_stage.groupBy("run_date").agg(
        F.count_if((F.col("_ok") > 0) & F.array_contains(stages, F.col("camada"))).alias("stages_succeeded"),
        F.sum(F.col("_runs") - F.col("_ok")).alias("failures"),
        F.sum(F.greatest(F.col("_runs") - F.lit(1), F.lit(0))).alias("reruns"),
        F.round(F.coalesce(F.sum("_secs"), F.lit(0.0)), 2).alias("total_seconds"),
        F.max(F.when(F.col("camada") == rules.stages[-1], F.col("_rows"))).alias("rows_loaded"),
    )
    return day.select("run_date", "stages_succeeded", F.col("failures").cast("long").alias("failures"),
                      F.col("reruns").cast("long").alias("reruns"),
                      (F.col("stages_succeeded") == len(rules.stages)).alias("completed"),
                      "total_seconds", "rows_loaded")


# ---------------------------------------------------------------- check SQL
# The same results restated as SQL over the run_log table.

RUN_SUCCESS_RATE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE status = 'sucesso') / NULLIF(count(*), 0) AS success_pct FROM run_log
"""
STAGE_MEAN_DURATION_SQL = "SELECT camada, avg(tempo_segundos) AS mean_seconds FROM run_log GROUP BY camada"
RUN_STATUS_COUNTS_SQL = "SELECT status, count(*) AS runs FROM run_log GROUP BY status"
RUN_MONITORING_SQL = """
SELECT camada, count(*) AS runs, count(*) FILTER (WHERE status = 'sucesso') AS successes,
       count(*) - count(*) FILTER (WHERE status = 'sucesso') AS failures,
       100.0 * count(*) FILTER (WHERE status = 'sucesso') / count(*) AS success_pct,
       avg(tempo_segundos) AS mean_seconds, max(data_execucao) AS last_run
FROM run_log GROUP BY camada
"""

RUN_DAILY_HEALTH_SQL = """
WITH per_stage AS (
  SELECT CAST(data_execucao AS DATE) AS run_date, camada, count(*) AS runs,
         count(*) FILTER (WHERE status = 'sucesso') AS ok,
         sum(tempo_segundos) FILTER (WHERE status = 'sucesso') AS secs,
         max(registros_processados) FILTER (WHERE status = 'sucesso') AS rows_ok
  FROM (SELECT DISTINCT * FROM run_log) GROUP BY 1, 2)
SELECT run_date,
  count(*) FILTER (WHERE ok > 0 AND camada IN ('bronze', 'silver', 'gold', 'load')) AS stages_succeeded,
  CAST(sum(runs - ok) AS BIGINT) AS failures, CAST(sum(greatest(runs - 1, 0)) AS BIGINT) AS reruns,
  count(*) FILTER (WHERE ok > 0 AND camada IN ('bronze', 'silver', 'gold', 'load')) = 4 AS completed,
  round(COALESCE(sum(secs), 0.0), 2) AS total_seconds,
  max(rows_ok) FILTER (WHERE camada = 'load') AS rows_loaded
FROM per_stage GROUP BY run_date
"""
