"""Backfill a streaming job by replaying historical data one period at a time."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from lakeloom.frames import map_concurrently, union_all
from lakeloom.model.specs import LOAD_DATE
from lakeloom.sources.extracts import filter_by_load_date
from lakeloom.streaming.job import StreamJob


def replay(job: StreamJob, *tables: DataFrame, periods: int = 3) -> DataFrame:
    """Replay `tables` as file streams in load date order and return the job's result. The job must not have run yet.

    The history is split into `periods` of roughly equal size. The job stops after each period and resumes from its
    checkpoint for the next, as it would between scheduled runs.
    """
    load_dates_df = union_all(df.select(LOAD_DATE) for df in tables)
    quantiles = [period / periods for period in range(1, periods + 1)]
    cutoff_dates = (
        load_dates_df.agg(percentile_approx(LOAD_DATE, quantiles)).first()[0] or []
    )

    tables_by_path = {
        f"{job.root}/inbox/{index}": df for index, df in enumerate(tables)
    }
    for after, until in pairwise([None, *cutoff_dates[:-1], None]):
        deliveries = [
            (filter_by_load_date(df, after, until), input_path)
            for input_path, df in tables_by_path.items()
        ]
        map_concurrently(job.spark, _deliver, deliveries)
        streams = [
            job.spark.readStream.schema(df.schema).parquet(input_path)
            for input_path, df in tables_by_path.items()
        ]
        job.start(*streams).awaitTermination()
    return job.result()


def _deliver(delivery: tuple[DataFrame, str]) -> None:
    df, input_path = delivery
    df.write.mode("append").parquet(input_path)
