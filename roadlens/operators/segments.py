"""Split a camera's history into segments that are tracked in parallel.

A tracker depends on all earlier frames, but forgets them: once the vehicles it
knew are gone, a tracker that started later is in the same state. Each segment
therefore starts without tracks, and the task of the segment before it reads on
into the next one until both trackers agree (:mod:`roadlens.operators.tracking`).
What the later one found up to that frame is dropped, and its tracks are numbered
on from there. A cut behind which the trackers never agree is taken out, and the
cameras concerned are tracked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _block(block_frames: int) -> Column:
    return F.floor(F.col("frame_no") / F.lit(block_frames)).cast("bigint")


def planned(frames: DataFrame, block_frames: int, split_rows: int) -> DataFrame:
    """``camera_id``, ``block`` and whether it ``opens`` a segment, for cameras that have more than one.

    A block is a stretch of frame numbers, and a segment holds about ``split_rows``
    rows. The count needs one small row per camera and block.
    """
    rows = frames.groupBy("camera_id", _block(block_frames).alias("block")).agg(F.count("*").alias("n"))
    by_camera = Window.partitionBy("camera_id")
    earlier = by_camera.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / F.lit(split_rows))
    opens = F.coalesce(F.col("part") != F.lag("part").over(by_camera.orderBy("block")), F.lit(False))
    return (rows.withColumn("part", part).withColumn("opens", opens)
            .withColumn("split", F.bool_or("opens").over(by_camera)).filter("split")
            .select("camera_id", "block", "opens"))


def _numbered(plan: DataFrame) -> DataFrame:
    """Each block's ``segment``, counted from 0 per camera."""
    until = Window.partitionBy("camera_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    return plan.withColumn("segment", F.sum(F.col("opens").cast("bigint")).over(until))


def in_segments(rows: DataFrame, plan: DataFrame, block_frames: int) -> DataFrame:
    """Rows of the planned cameras with their ``segment``.

    The block that opens a segment is also listed, as ``ahead``, under the segment before.
    """
    own = F.struct(F.col("segment"), F.lit(False).alias("ahead"))
    before = F.struct((F.col("segment") - 1).alias("segment"), F.lit(True).alias("ahead"))
    return (rows.withColumn("block", _block(block_frames)).join(_numbered(plan), ["camera_id", "block"])
            .withColumn("_in", F.explode(F.when(F.col("opens"), F.array(own, before)).otherwise(F.array(own))))
            .drop("block", "opens", "segment").select("*", "_in.*").drop("_in"))


def joints(tracked: DataFrame) -> DataFrame:
    """How each segment but a camera's first continues the one before it.

    ``since`` is the frame at which both trackers agree, null if they never do. Later
    tracks get their number in the segment plus ``shift``; those alive at that frame
    are looked up in ``alive``.
    """
    order = Window.partitionBy("camera_id").orderBy("segment")
    known = (tracked.filter("kind = 'joint'")
             .select("camera_id", (F.col("segment") + 1).alias("segment"), F.col("frame_no").alias("since"),
                     "made", "made_next", "alive")
             .withColumn("_before", F.coalesce(F.lag("made_next").over(order), F.lit(0)))
             .withColumn("_total", F.sum(F.col("made") - F.col("_before")).over(order)))
    # A track that lived through a whole segment has no number of its own there.
    older = F.exists(F.map_values("alive"), lambda number: number <= F.col("_before"))
    return known.select(
        "camera_id", "segment", F.when(~older, F.col("since")).alias("since"),
        (F.col("_total") - F.col("made_next")).alias("shift"),
        F.transform_values("alive", lambda _, number: number + F.col("_total") - F.col("made")).alias("alive"))


def without_failed(plan: DataFrame, joined: DataFrame) -> DataFrame:
    """The plan of the cameras with a failed cut, less these cuts."""
    failed = joined.filter("since is null").select("camera_id", "segment", F.lit(True).alias("failed"))
    return (_numbered(plan).join(failed.select("camera_id").distinct(), "camera_id", "left_semi")
            .join(failed, ["camera_id", "segment"], "left")
            .select("camera_id", "block", (F.col("opens") & F.col("failed").isNull()).alias("opens")))


def stitched(tracked: DataFrame, joined: DataFrame) -> DataFrame:
    """One history per camera from the tracks of its segments."""
    number = F.coalesce(F.try_element_at("alive", "track_id"), F.col("track_id") + F.coalesce("shift", F.lit(0)))
    return (tracked.filter("kind != 'joint'").drop("alive").join(joined, ["camera_id", "segment"], "left")
            .filter("since is null or frame_no > since").withColumn("track_id", number))
