"""Streaming pollution alerts from station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.domain.readings import CORRECTION_ORDER, PM25_LIMIT, clean_metric
from tallyhouse.functions.timestamps import HOUR, hour_number, period_start
from tallyhouse.sinks.merges import upsert_latest
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import resolve_output_dir
from tallyhouse.streaming.job import StreamJob

CURRENT_READINGS_SCHEMA = """
    station_id bigint, hour_ts timestamp_ntz, received_ts timestamp_ntz, reading_id bigint,
    city_id bigint, pm25 double, measured_on date"""
ALERTS_SCHEMA = """
    station_id bigint, hour_ts timestamp_ntz, reading_id bigint, pm25 double, city_name string,
    measured_on date"""


class PollutionAlerts(StreamJob):
    """Maintains one alert per station and hour whose latest reading exceeds the PM2.5 limit.

    Corrections can arrive at any time, so the latest reading for every hour is stored even if it is
    within the limit. Each micro-batch is upserted into the affected date partitions, whose alerts
    are then recomputed. This inserts, updates and retracts alerts as needed.
    """

    table = "readings"
    arrival = "received_ts"
    columns = ("station_id", "city_id", "measured_ts", "pm25")
    closes_the_past = False

    def __init__(self, spark: SparkSession, job_dir: str, cities: DataFrame):
        super().__init__(spark, job_dir)
        self.cities = cities
        self.standing = StoredTable(
            spark, f"{job_dir}/standing", CURRENT_READINGS_SCHEMA, "measured_on"
        )
        self.alerts = StoredTable(
            spark, f"{job_dir}/alerts", ALERTS_SCHEMA, "measured_on"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"alerts": self.source().writeStream.foreachBatch(self.process)}

    def process(self, batch: DataFrame, _batch_id: int) -> None:
        """Apply one micro-batch idempotently."""
        readings = batch.select(
            "station_id",
            period_start(hour_number("measured_ts"), HOUR).alias("hour_ts"),
            *CORRECTION_ORDER,
            "city_id",
            clean_metric("pm25").alias("pm25"),
            F.to_date("measured_ts").alias("measured_on"),
        )
        partitions = upsert_latest(
            self.standing, readings, ["station_id", "hour_ts"], CORRECTION_ORDER
        )
        exceedances = self.standing.read(partitions).filter(F.col("pm25") > PM25_LIMIT)
        self.alerts.replace(
            exceedances.join(self.cities, "city_id", "left"), partitions
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("measured_on")


def stream_reading_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of pollution alerts, retracting those invalidated by corrections."""
    job_dir = resolve_output_dir(spark, out_dir, "stream_reading_alerts")
    return PollutionAlerts(
        spark, job_dir, read_validated(spark, data_dir, "cities")
    ).replay(data_dir)
