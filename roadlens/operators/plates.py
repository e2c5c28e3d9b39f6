"""Licence plates: OCR candidate selection, enrichment and registry matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import clean_plate, normalise_plate

MIN_CONFIDENCE = 0.3


def best_plates(readings: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The most confident valid plate per event that has one, then the earlier seq.

    A partial/final ``min_by`` over the distinct readings.
    """
    cand = (readings.dropDuplicates()
            .filter(F.col("confidence") >= F.lit(min_confidence))
            .withColumn("_plate", clean_plate("text"))
            .filter(F.col("_plate").isNotNull()))
    return cand.groupBy("event_id").agg(
        F.min_by("_plate", F.struct(-F.col("confidence"), F.col("seq"))).alias("plate"))


def plate_resolution(events: DataFrame, readings: DataFrame,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Every event with its best plate reading, null when it has none."""
    best = best_plates(readings, min_confidence)
    return (events.select(F.col("_id").alias("event_id"))
            .join(best, "event_id", "left").select("event_id", "plate"))


def event_plate_enrichment(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored plate when present, else the OCR plate, with its source."""
    ocr = best_plates(readings).withColumnRenamed("event_id", "_id")
    stored = F.col("license_plate")
    has_stored = stored.isNotNull() & (stored != "")
    return (events.select("_id", "license_plate").join(ocr, "_id", "left")
            .select("_id",
                    F.when(has_stored, stored).otherwise(F.col("plate")).alias("plate"),
                    F.when(has_stored, F.lit("stored"))
                    .when(F.col("plate").isNotNull(), F.lit("ocr")).alias("plate_source")))


def plate_owner_match(events: DataFrame, cars: DataFrame) -> DataFrame:
    """Every (event, car) pair whose normalised plates are equal and non-empty."""
    e = (events.select(F.col("_id").alias("event_id"),
                       normalise_plate("license_plate").alias("plate"))
         .filter(F.length("plate") > 0))
    c = (cars.select(F.col("id").alias("car_id"), normalise_plate("license_number").alias("plate"),
                     "owner")
         .filter(F.length("plate") > 0))
    return e.join(c, "plate").select("event_id", "car_id", "plate", "owner")


def registry_plate_cleanup(cars: DataFrame) -> DataFrame:
    """Cleaned plate per car and how many other cars share it."""
    d = cars.select("id", "license_number", clean_plate("license_number").alias("plate_clean"))
    # A partial/final count per plate, joined back: a plate shared by very many
    # cars is split by adaptive skew handling instead of filling one window.
    counts = (d.filter(F.col("plate_clean").isNotNull()).groupBy("plate_clean")
              .agg(F.count(F.lit(1)).alias("_n")))
    return (d.join(counts, "plate_clean", "left")
            .select("id", "license_number", "plate_clean",
                    F.coalesce(F.col("_n") - 1, F.lit(0)).cast("bigint").alias("shared_with")))
