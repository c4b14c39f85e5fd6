"""Streaming scores: arriving test pairs are scored and published as messages, and messages counted on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.pair_features import count_tables, with_counts
from cartwheel.plans.common import store_and_reload, table
from cartwheel.plans.geo import current_locations
from cartwheel.plans.inputs import json_number, parse_predictions, with_value
from cartwheel.plans.models import fit_scorer, pair_probabilities
from cartwheel.sources.tables import load_user_log
from cartwheel.streaming.common import batch_writer, folders, run_available, stream_table
from cartwheel.streaming.jobs import latest_published

#: Latitudes that a square web map can show.
MAP_LAT = 85.05112878
HEATMAP = "day date, cell_lon int, cell_lat int, n_messages long, mean_prob double, max_prob double"


def prediction_message(df: DataFrame) -> DataFrame:
    """Add ``message``: a JSON object of the prediction with nulls kept."""
    body = F.struct("user_id", "merchant_id", "user_loc", "merchant_loc", "prob")
    return df.withColumn("message", F.to_json(body, {"ignoreNullFields": "false"}))


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    checkpoint: str | None = None,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Score test pairs as they arrive and publish messages with both locations.

    User, merchant and pair counts and the locations are stored once before the stream starts, and the
    classifier is fit on the train pairs with their counts, stored as well.  Each arriving pair, known before or not, is joined to
    the stored counts and to the location and site tables, and scored.
    """
    ck, out = folders(spark, "stream_predictions", checkpoint, out)
    log_counts = count_tables(load_user_log(spark, data_dir))
    counts = [store_and_reload(spark, t, f"{level}_counts") for level, t in zip(("user", "merchant", "pair"), log_counts)]
    labelled = table(spark, data_dir, "train_pairs").groupBy("user_id", "merchant_id").agg(F.max("label").alias("label"))
    model = fit_scorer(store_and_reload(spark, with_counts(labelled, *counts), "labelled_counts"))
    locs = store_and_reload(spark, current_locations(table(spark, data_dir, "user_places")).select(
        "user_id", F.array("lon", "lat").alias("user_loc")
    ), "user_locations")
    sites = store_and_reload(spark, table(spark, data_dir, "merchant_sites").groupBy("merchant_id").agg(
        F.min_by(F.array("lon", "lat"), F.col("site_id")).alias("merchant_loc")
    ), "merchant_locations")
    arriving = stream_table(spark, data_dir, "test_pairs", max_files_per_trigger, source)
    scored = pair_probabilities(model, with_counts(arriving, *counts))
    placed = scored.hint("shuffle_hash").join(locs, "user_id", "left").join(sites, "merchant_id", "left")
    out_df = prediction_message(placed.select("user_id", "merchant_id", "user_loc", "merchant_loc", "prob"))
    run_available(out_df.writeStream.format("parquet").option("path", out), ck)
    return spark.read.parquet(out)


def prediction_heatmap(messages: DataFrame, degrees: int = 5) -> DataFrame:
    """Predictions per day and map square of the user's location, from stored or streaming messages.

    Messages without a usable prediction or a place on the map are left out.  Probabilities add up as
    decimals, so their order does not matter.
    """
    place = F.try_variant_get(F.try_parse_json("payload"), "$.user_loc", "array<variant>")
    usable = with_value(parse_predictions(messages).where("prediction IS NOT NULL"), "place", place)
    located = usable.select(
        F.to_date("ts").alias("day"), "prediction.prob", F.size("place").alias("parts"),
        json_number(F.get("place", F.lit(0))).alias("lon"), json_number(F.get("place", F.lit(1))).alias("lat"),
    ).where((F.col("parts") == 2) & F.col("lon").between(-180, 180) & F.col("lat").between(-MAP_LAT, MAP_LAT))
    cells = [(F.floor(c) - F.pmod(F.floor(c), F.lit(degrees))).cast("int").alias(f"cell_{c}") for c in ("lon", "lat")]
    sums = located.select("day", *cells, "prob").groupBy("day", "cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(F.col("prob").cast("decimal(28,20)")).alias("total"), F.max("prob").alias("max_prob")
    )
    return sums.select("day", "cell_lon", "cell_lat", "n_messages", (F.col("total").cast("double") / F.col("n_messages")).alias("mean_prob"), "max_prob")


def stream_prediction_heatmap(
    spark: SparkSession,
    data_dir: str,
    channel: str = "result",
    degrees: int = 5,
    checkpoint: str | None = None,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Keep the map of published predictions current as messages stream in.

    State holds one row per day and square, however many messages there are, and each batch publishes
    the whole map under its id, so a batch that runs again rewrites the same map.  A batch of few files is
    dealt to all tasks before its messages are read.
    """
    ck, out = folders(spark, "stream_prediction_heatmap", checkpoint, out)
    messages = stream_table(spark, data_dir, "channel_messages", max_files_per_trigger, source).where(F.col("channel") == channel)
    run_available(prediction_heatmap(messages.repartition("msg_id"), degrees).writeStream.outputMode("complete").foreachBatch(batch_writer(out)), ck)
    return latest_published(spark, out, HEATMAP)
