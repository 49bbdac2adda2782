"""Streaming jobs: positions arrive as files; dimensions are read whole.

Each job is a ``readStream`` over the positions folder with the declared
schema, stream-static joins against the small dimensions, and a table sink
with its own checkpoint.  Restarting a job with the same checkpoint resumes
after the last committed micro-batch, so rows are neither lost nor repeated:
the file source and the table sink are both tracked by the checkpoint, and
deduplication state lives in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haltline import schemas
from haltline.config import FeedConfig
from haltline.functions.geo import is_finite
from haltline.operators import extract, routing
from haltline.operators.extract import live_stations
from haltline.operators.joins import small_side
from haltline.schemas import CANDIDATE_COLUMNS
from haltline.sinks.table import publish_table

COUNTS = T.StructType(
    [
        T.StructField("integration", T.StringType()),
        T.StructField("candidates", T.LongType()),
        T.StructField("kept", T.LongType()),
    ]
)


def read_positions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The positions table as a stream; ``path`` is a folder of files or a single file."""
    reader = spark.readStream.schema(schemas.POSITIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, since the file source takes a plain path to be a folder.
    return reader.parquet(path if "*" in path else f"{path[:-1]}[{path[-1]}]")


def start_stop_extract(stream: DataFrame, providers: DataFrame, partner_allowlists: DataFrame,
                       countries: DataFrame, table: str, checkpoint: str,
                       cfg: FeedConfig = FeedConfig(), available_now: bool = True,
                       path: str | None = None):
    """Keep the partner extract current in ``table`` as position files arrive."""
    rows = extract.stop_provider_extract(
        stream, providers, partner_allowlists, countries, cfg.partner, cfg.station_types,
        streaming=True,
    )
    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if path:
        w = w.option("path", path)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.toTable(table)


def streaming_candidates(stream: DataFrame, providers: DataFrame, partner_allowlists: DataFrame,
                         countries: DataFrame, rules: DataFrame, integration_providers: DataFrame,
                         cfg: FeedConfig = FeedConfig()) -> DataFrame:
    """Distinct integration candidates of the stream, tagged with the usage verdict."""
    terminals = extract.live_station_terminals(stream, cfg.station_types, dedupe=False)
    allowed = extract.partner_allowed_providers(partner_allowlists, cfg.partner)
    with_provider = extract.allowed_stop_providers(terminals, extract.provider_lookup(providers), allowed)
    ext = extract.with_countries(with_provider, countries).select(*schemas.EXTRACT_COLUMNS)
    routed = routing.routed_stop_providers(ext, rules, integration_providers)
    cands = routed.select(*CANDIDATE_COLUMNS, "integration", "mode", "ordinal").dropDuplicates(
        [*CANDIDATE_COLUMNS, "integration"]
    )
    skip = small_side(rules.select("integration", "skip_usage_filter"))
    from haltline.functions.usage import passes_usage

    return cands.join(skip, "integration", "left").withColumn(
        "passes",
        passes_usage(F.col("skip_usage_filter"), F.col("mode"), F.col("country_name"),
                     F.col("bookingCountYearly"), F.col("usageFactor"), cfg.booking_override),
    )


def start_candidate_counts(stream: DataFrame, providers: DataFrame, partner_allowlists: DataFrame,
                           countries: DataFrame, rules: DataFrame, integration_providers: DataFrame,
                           table: str, checkpoint: str, cfg: FeedConfig = FeedConfig(),
                           available_now: bool = True):
    """Running per-integration candidate and kept counts, published to ``table`` per batch.

    The counts are a stateful aggregation over deduplicated candidates.  Each
    micro-batch writes the complete current counts as a new snapshot and
    swaps the table onto it, so readers always see one whole batch's counts.
    """
    cands = streaming_candidates(stream, providers, partner_allowlists, countries, rules,
                                 integration_providers, cfg)
    counts = cands.groupBy("integration").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(F.col("passes").cast("long")).alias("kept"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, table, COUNTS, location=f"{checkpoint.rstrip('/')}_snapshots")

    w = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(replace)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def quarantine_reason(cfg: FeedConfig = FeedConfig()):
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = (~is_finite(lat)) | (~is_finite(lon)) | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return (
        F.when(missing, F.lit("no_coordinates"))
        .when(out_of_range, F.lit("out_of_range"))
        .when((lat == 0) & (lon == 0), F.lit("placeholder"))
        .when(F.col("countryId").isNull(), F.lit("no_country"))
    )


def start_position_quarantine(stream: DataFrame, table: str, checkpoint: str,
                              cfg: FeedConfig = FeedConfig(), available_now: bool = True,
                              path: str | None = None):
    """Append live station rows with unusable coordinates or country to ``table``."""
    rows = live_stations(stream, cfg.station_types).select(
        "id", "latitude", "longitude", "countryId", quarantine_reason(cfg).alias("reason")
    ).filter(F.col("reason").isNotNull())
    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if path:
        w = w.option("path", path)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.toTable(table)
