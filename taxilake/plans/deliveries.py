"""What delivered files hold: layouts by their headers, changed columns, lines sent before, and when trips arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions import parsing
from taxilake.operators.star import broadcast_if_small
from taxilake.plans import silver
from taxilake.plans.audits import PLAIN_INTEGER
from taxilake.plans.pipeline import Sources
from taxilake.plans.warehouse import lasting_warehouse
from taxilake.session import state_root
from taxilake.sources.layouts import GPS, LAYOUTS, ZONE

FIELDS = 18


def header_names(header: str = "header") -> Column:
    """A header line's column names, trimmed of spaces and in lower case."""
    return F.transform(F.split(header, ","), lambda n: F.lower(F.trim(n)))


def positional(lines: Mapping[str, DataFrame]) -> DataFrame:
    """All folders' lines as (source_file, folder, fields), the fields in file order."""
    parts = [lines[name].select("source_file", F.lit(name).alias("folder"), F.array(*layout.fields).alias("fields"))
             for name, layout in LAYOUTS.items()]
    return parts[0].union(parts[1])


def _landed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    src = Sources(spark, source_dir)
    return src.deliveries(), {ZONE.folder: src.zone_lines(), GPS.folder: src.gps_lines()}


# lines sent before --------------------------------------------------------------------------

def resent_lines(deliveries: DataFrame, lines: Mapping[str, DataFrame]) -> DataFrame:
    """Per delivered file, how many of its lines an earlier file of its folder has, and which has most.

    Lines count by fingerprint and file first. Fingerprints found in the same files are then put
    together before files are paired, so a line that every file holds costs one group, not a
    pair for each of its occurrences.
    """
    state_root(deliveries.sparkSession)
    exact = F.transform("fields", lambda f: F.concat(F.length(F.coalesce(f, F.lit(""))), F.lit(":"), F.coalesce(f, F.lit(""))))
    files = deliveries.select("source_file", "folder", "landed_at")
    seen = (positional(lines).select("source_file", "folder", F.unhex(F.md5(F.array_join(exact, ""))).alias("line"))
            .groupBy("folder", "line", "source_file").agg(F.count("*").alias("n"))
            .join(broadcast_if_small(files), ["source_file", "folder"]).checkpoint())
    place = F.struct("landed_at", "source_file")
    shared = (seen.groupBy("folder", "line").agg(F.sort_array(F.collect_list(F.struct(place.alias("file"), "n"))).alias("found"))
              .where(F.size("found") > 1)
              .select(F.col("found.file").alias("files"), F.posexplode("found").alias("place", "own"))
              .groupBy("files", "place").agg(F.sum("own.n").alias("n"))
              .where("place > 0").withColumn("source_file", F.expr("files[place].source_file")))
    repeated = shared.groupBy("source_file").agg(F.sum("n").alias("repeated_lines"))
    pairs = (shared.select("source_file", "n", F.explode(F.expr("slice(files, 1, place)")).alias("earlier"))
             .groupBy("source_file", F.col("earlier.source_file").alias("earlier")).agg(F.sum("n").alias("n")))
    original = pairs.groupBy("source_file").agg(F.min_by("earlier", F.struct(-F.col("n"), "earlier")).alias("original_file"))
    total = seen.groupBy("source_file").agg(F.sum("n").alias("line_count"))
    count, again = (F.coalesce(c, F.lit(0)) for c in ("line_count", "repeated_lines"))
    return (files.join(total, "source_file", "left").join(repeated, "source_file", "left")
            .join(original, "source_file", "left")
            .select("source_file", count.alias("line_count"), again.alias("repeated_lines"),
                    F.when(count > 0, again / count).alias("repeated_share"), "original_file"))


def resent_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return resent_lines(*_landed(spark, source_dir))


# layouts ------------------------------------------------------------------------------------

def layout_catalog(deliveries: DataFrame, lines: Mapping[str, DataFrame]) -> DataFrame:
    """Every layout among the headers, column by column, with the type that its values have.

    All positions of a layout are counted in one pass over the lines. A value is an int, or else a
    double, a timestamp or text; a column takes the narrowest type that holds all its values.
    """
    named = deliveries.where(F.col("header").isNotNull()).select("source_file", "folder", header_names().alias("names"))
    named = named.withColumn("layout", F.array_join("names", ","))

    def kinds(i: int) -> Column:
        v = F.when(F.col("fields")[i] != "", F.col("fields")[i])
        whole = v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull()
        time = v.rlike(parsing.TIME_PATTERN) & F.try_to_timestamp(v, F.lit(parsing.TIME_FORMAT)).isNotNull()
        kind = F.when(whole, "int").when(v.rlike(parsing.DECIMAL_PATTERN), "double").when(time, "timestamp").otherwise("text")
        return F.when(v.isNotNull(), kind)

    typed = (positional(lines).join(broadcast_if_small(named.select("source_file", "folder", "layout")), ["source_file", "folder"])
             .select("layout", F.posexplode(F.array(*map(kinds, range(FIELDS)))).alias("position", "kind")))
    counts = typed.where("kind IS NOT NULL").groupBy("layout", (F.col("position") + 1).alias("position")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"{k}_values") for k in ("int", "double", "timestamp", "text")))
    columns = (named.groupBy("layout").agg(F.count("*").alias("file_count"), F.first("names").alias("names"))
               .select("layout", "file_count", F.posexplode("names").alias("position", "column_name"))
               .withColumn("position", F.col("position") + 1))
    known = F.lit(None).cast("string")
    for layout in LAYOUTS.values():
        known = F.when(F.col("layout") == ",".join(layout.fields).lower(), layout.schema_version).otherwise(known)
    n = {k: F.coalesce(f"{k}_values", F.lit(0)) for k in ("int", "double", "timestamp", "text")}
    other = lambda *kept: sum(c for k, c in n.items() if k not in kept) == 0
    inferred = (F.when(sum(n.values()) == 0, "string").when(other("int"), "int").when(other("int", "double"), "double")
                .when(other("timestamp"), "timestamp").otherwise("string"))
    return columns.join(counts, ["layout", "position"], "left").select(
        "layout", "position", "column_name", known.alias("known_layout"), "file_count", inferred.alias("inferred_type"),
        *(c.alias(f"{k}_values") for k, c in n.items()))


def delivered_layout_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return layout_catalog(*_landed(spark, source_dir))


def bound_by_header(deliveries: DataFrame, lines: Mapping[str, DataFrame]) -> DataFrame:
    """All lines with the name of the layout that their file's header states; null for any other header."""
    layout = F.lit(None).cast("string")
    for known in LAYOUTS.values():
        names = F.array(*(F.lit(f.lower()) for f in known.fields))
        layout = F.when(header_names() == names, known.name).otherwise(layout)
    stated = deliveries.select("source_file", layout.alias("layout"))
    return positional(lines).join(broadcast_if_small(stated), "source_file", "left")


def header_bound_unified_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unified trips with each file read in its header's layout, as stored in the lasting warehouse.

    Lines under any other header are kept apart with their file's name, and a small table
    counts the lines of each layout and those kept apart.
    """
    bound = bound_by_header(*_landed(spark, source_dir))
    wh = lasting_warehouse(spark, source_dir, "headers")
    wh.stage(bound.where("layout IS NULL").select("source_file", "folder", "fields"), "bronze.unbound_lines")
    counts = bound.groupBy(F.coalesce("layout", F.lit("quarantined")).alias("layout")).agg(F.count("*").alias("row_count"))
    wh.stage(counts, "quality.lines_by_header")
    trips = silver.repair_unified(silver.conform_by_layout(bound.where("layout IS NOT NULL"), "fields", "layout"))
    stored = wh.stage(trips, "silver.header_bound_trips")
    wh.commit()
    return stored


# changed columns ----------------------------------------------------------------------------

def value_shape(value: Column) -> Column:
    """A value with each run of digits as '9' and of letters as 'a'; missing gives ''."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(value, F.lit("")), "[0-9]+", "9"), "[A-Za-z]+", "a")


def column_changes(deliveries: DataFrame, lines: Mapping[str, DataFrame]) -> DataFrame:
    """Per delivered file and column, how far its values' shapes differ from the files before it.

    ``changed_share`` is the share of lines that would have to change shape to match the folder's
    previous file, ``new_share`` that of lines with a shape no earlier file has. Both are null for a
    folder's first file. Lines are counted by shape once; all else works on those counts.
    """
    state_root(deliveries.sparkSession)
    counts = (positional(lines).select("folder", "source_file", F.posexplode(F.transform("fields", value_shape)).alias("position", "shape"))
              .groupBy("folder", "source_file", "position", "shape").agg(F.count("*").alias("n")).checkpoint())
    in_order = Window.partitionBy("folder").orderBy("landed_at", "source_file")
    files = (counts.where("position = 0").groupBy("folder", "source_file").agg(F.sum("n").alias("total"))
             .join(deliveries.select("folder", "source_file", "landed_at"), ["folder", "source_file"])
             .withColumns({"place": F.row_number().over(in_order), "next_file": F.lead("source_file").over(in_order)})
             .drop("landed_at").checkpoint())
    placed = counts.join(broadcast_if_small(files), ["folder", "source_file"])
    share = F.col("n") / F.col("total")
    sides = F.array(F.struct(F.col("source_file").alias("file"), share.alias("share")),
                    F.struct(F.col("next_file").alias("file"), (-share).alias("share")))
    changed = (placed.select("folder", "position", "shape", F.inline(sides)).where("file IS NOT NULL")
               .groupBy("folder", "file", "position", "shape").agg(F.sum("share").alias("gap"))
               .groupBy("folder", F.col("file").alias("source_file"), "position").agg((F.sum(F.abs("gap")) / 2).alias("changed_share")))
    new = (placed.groupBy("folder", "position", "shape").agg(F.min(F.struct("place", "source_file", "n")).alias("first"))
           .groupBy("folder", F.col("first.source_file").alias("source_file"), "position").agg(F.sum("first.n").alias("new_lines")))
    names = F.when(F.col("folder") == GPS.folder, F.array(*map(F.lit, GPS.fields))).otherwise(F.array(*map(F.lit, ZONE.fields)))
    later = F.col("place") > 1
    key = ["folder", "source_file", "position"]
    return (files.select("*", F.posexplode(names).alias("position", "column_name")).join(changed, key, "left").join(new, key, "left")
            .select("source_file", (F.col("position") + 1).alias("position"), "column_name",
                    F.when(later, F.col("changed_share")).alias("changed_share"),
                    F.when(later, F.coalesce("new_lines", F.lit(0)) / F.col("total")).alias("new_share")))


def delivery_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_changes(*_landed(spark, source_dir))


# arrival ------------------------------------------------------------------------------------

def month_closing(deliveries: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Per pickup month, how many of its trips first arrived in each month, and the share known by then."""
    landed = broadcast_if_small(deliveries.select("source_file", "landed_at"))
    month = lambda c: F.trunc(c, "month")
    first = (silver.silver_candidates(zone_lines, keep=("source_file",)).select("trip_id", "pickup_datetime", "source_file")
             .join(landed, "source_file").groupBy("trip_id")
             .agg(F.min("landed_at").alias("landed_at"), F.min("pickup_datetime").alias("pickup_datetime")))
    new = first.groupBy(month("pickup_datetime").alias("pickup_month"), month("landed_at").alias("landed_month")) \
        .agg(F.count("*").alias("new_trips"))
    each = Window.partitionBy("pickup_month")
    known = F.sum("new_trips").over(each.orderBy("landed_month"))
    return new.withColumns({"known_trips": known, "known_share": known / F.sum("new_trips").over(each)})


def month_closing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return month_closing(src.deliveries(), src.zone_lines())
