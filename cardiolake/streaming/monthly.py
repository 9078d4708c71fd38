"""Monthly admission and death counts kept current as export lines stream in.

Each micro-batch stores, for every admission it mentions, the export line that
wins in it (latest export, then greatest file, then line) as a narrow row under
the batch's id, so a replayed batch overwrites its own output. Reading the
counts takes the winning line of each admission over all batches, which equals
the batch answer over the same lines. No state lives in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardiolake.functions import dates as D
from cardiolake.functions.clinical import decode
from cardiolake.functions.measures import round_ratio
from cardiolake.functions.text import admission_key
from cardiolake.schema import OUTCOME_CODES


def line_facts(lines: DataFrame) -> DataFrame:
    """What one export line says about its admission: key, ordering, month and death."""
    dated = D.resolve_dates(lines.select("sno", "doa", "dod", "month_year", "outcome",
                                         "source_file", "source_line", "exported_at"))
    return dated.select(
        admission_key().alias("admission"), F.col("exported_at").cast("timestamp").alias("exported_at"),
        "source_file", "source_line",
        F.year("admission_date").alias("year"), F.month("admission_date").alias("month"),
        F.when(decode("outcome", OUTCOME_CODES) == "Expired", 1).otherwise(0).alias("expired"))


def _winners(facts: DataFrame) -> DataFrame:
    """The winning line of every admission."""
    rank = F.struct("exported_at", "source_file", "source_line")
    kept = [c for c in facts.columns if c != "admission"]
    return (facts.groupBy("admission").agg(F.max_by(F.struct(*kept), rank).alias("line"))
            .select("admission", "line.*"))


def run_monthly_counts(spark: SparkSession, landing: str, store: str, checkpoint: str,
                       schema: StructType, files_per_batch: int = 8) -> None:
    """Process every export file now in `landing`, storing the winning lines, then stop."""
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))
    query = (line_facts(lines).writeStream
             .foreachBatch(lambda df, epoch: _winners(df).write.mode("overwrite").parquet(f"{store}/batch={epoch}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def monthly_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current admissions, deaths and mortality per admission month."""
    current = _winners(spark.read.parquet(store).drop("batch")).where(F.col("year").isNotNull())
    g = current.groupBy("year", "month").agg(F.count(F.lit(1)).alias("admissions"),
                                             F.sum("expired").cast("long").alias("deaths"))
    return g.select("year", "month", "admissions", "deaths",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_pct")) \
        .orderBy("year", "month")


def monthly_counts_batch(cleaned: DataFrame) -> DataFrame:
    """The same counts from the cleaned table in one batch query."""
    g = (cleaned.where(F.col("admission_date").isNotNull())
         .groupBy(F.year("admission_date").alias("year"), F.month("admission_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("admissions"),
              F.count_if(F.col("outcome") == "Expired").alias("deaths")))
    return g.select("year", "month", "admissions", "deaths",
                    round_ratio(F.col("deaths"), F.col("admissions"), 2, 100).alias("mortality_pct")) \
        .orderBy("year", "month")
