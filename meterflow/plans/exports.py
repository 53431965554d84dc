"""Hands out stored readings as JSON-lines files that the line load takes back without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.outcomes import reading_rows
from meterflow.plans.jobs import assess_lines
from meterflow.schemas import KNOWN_TYPES, MAX_MEASURES, SENSOR_MEASURES
from meterflow.session import landed

_SLOTS = [f"m{i}" for i in range(MAX_MEASURES)]


def _number(value: Column) -> Column:
    """A double as a JSON number that is read back as the same double; NaN stays bare.

    With an exponent it is never read as a decimal, which has no negative zero.
    """
    text = value.cast("string")
    return (F.when(F.isnan(value), "NaN").when(F.abs(value) == float("inf"), F.when(value > 0, "1e999").otherwise("-1e999"))
            .when(text.contains("E"), text).otherwise(F.concat(text, F.lit("e0"))))


def reading_line(rows: DataFrame) -> Column:
    """Each reading row as one JSON object with its type's field names; absent measures are left out."""
    texts = F.to_json(F.struct("building_id", "measurement_point_id", F.col("recorded_at_text").alias("recorded_at")))
    names = F.create_map(*(part for t in KNOWN_TYPES for part in (F.lit(t), F.array(*map(F.lit, SENSOR_MEASURES[t])))))
    measures = F.zip_with(F.element_at(names, rows["sensor_type"]), F.array(*_SLOTS), lambda name, value: F.concat(F.lit(',"'), name, F.lit('":'), _number(value)))
    # Slots that the type does not use have no name, and absent measures no text: both are null and skipped.
    return F.concat(F.substring(texts, F.lit(1), F.length(texts) - 1), F.array_join(measures, ""), F.lit("}"))


def write_building_files(rows: DataFrame, folder: str) -> None:
    """Write reading rows to text files below ``folder``, apart for every building and sensor type.

    A building's folder is named by the digest of its id, since ids may hold any character, be empty or differ in
    letter case only.  Rows are dealt by building and type first, so that there are few files; a large building is split.
    """
    lines = rows.select(F.sha2("building_id", 256).alias("building"), "sensor_type", reading_line(rows).alias("line"))
    lines.hint("rebalance", "building", "sensor_type").write.partitionBy("building", "sensor_type").text(folder)


def read_building_files(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of the files that ``write_building_files`` made, by the rules of the line load."""
    files = spark.read.schema("line string, building string, sensor_type string").text(folder, lineSep="\n")
    judged = assess_lines(files, {t: t for t in KNOWN_TYPES})
    return reading_rows(judged, F.col("outcome") == "written", keep=())


def export_building_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write the files, read them back and compare: one row per building and sensor type.

    Raises ``ValueError`` if the files of any building do not give exactly the readings that were exported.
    """
    write_building_files(rows, folder)
    columns = ["building_id", "sensor_type", "measurement_point_id", "recorded_at", *_SLOTS]
    # Hashes skip nulls, so measures are hashed as text that names them.
    digest = F.xxhash64("measurement_point_id", F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ["recorded_at", *_SLOTS])))
    both = rows.select(*columns, F.lit(1).alias("side")).union(read_building_files(rows.sparkSession, folder).select(*columns, F.lit(-1)))
    back = F.col("side") == -1
    found = landed(both.groupBy("building_id", "sensor_type").agg(
        F.count(F.when(~back, 1)).alias("exported"), F.count(F.when(back, 1)).alias("reloaded"),
        F.count(F.when(back & F.col("recorded_at").isNull(), 1)).alias("null_times"),
        F.min(F.when(back, F.col("recorded_at"))).alias("first_recorded_at"), F.max(F.when(back, F.col("recorded_at"))).alias("last_recorded_at"),
        F.sum(digest.cast("decimal(20,0)") * F.col("side")).alias("difference")), "exported")
    wrong = found.where("exported <> reloaded OR difference <> 0").first()
    if wrong:
        raise ValueError(f"the files of building {wrong['building_id']!r} do not give its {wrong['sensor_type']} readings")
    return found.drop("difference")
