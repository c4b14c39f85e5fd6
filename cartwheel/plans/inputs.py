"""Jobs that load text files and published messages into typed tables and set aside what is unusable."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.plans.common import store_and_reload, table
from cartwheel.session import job_dir
from cartwheel.sources.tables import SCHEMAS
from cartwheel.sources.text import parse_lines, read_lines

#: Text files by table: how many fields a line has, and whether it may have more.
TEXT_INPUTS = {"user_info": (3, False), "train_pairs": (3, False), "test_pairs": (2, True), "user_log": (7, False), "user_merchant": (5, False)}


def text_schema(name: str) -> StructType:
    """The columns of a text file: those of its table, without the position in the log."""
    return StructType([f for f in SCHEMAS[name].fields if f.name != "seq"])


def load_text_inputs(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``{name}.csv`` of ``text_dir`` for every input table and report the counts of each.

    Writes the typed tables under their names and the rejected lines as ``rejected`` (table_name,
    line).  Every data line is either loaded or rejected.
    """
    out_dir = out_dir or job_dir(spark, "text_inputs")
    reports, rejected = [], []
    for name, (n_fields, more) in TEXT_INPUTS.items():
        parsed = parse_lines(read_lines(spark, f"{text_dir}/{name}.csv"), text_schema(name), n_fields, more)
        loaded = store_and_reload(spark, parsed.where("record IS NOT NULL").select("record.*"), name, f"{out_dir}/{name}")
        rejected.append(parsed.where("record IS NULL").select(F.lit(name).alias("table_name"), "line"))
        nulls = reduce(Column.__add__, [F.col(c).isNull().cast("long") for c in loaded.columns])
        reports.append(loaded.agg(F.count(F.lit(1)).alias("n_loaded"), F.coalesce(F.sum(nulls), F.lit(0)).alias("n_nulls")).withColumn("table_name", F.lit(name)))
    lines = store_and_reload(spark, reduce(DataFrame.union, rejected), "rejected_lines", f"{out_dir}/rejected")
    refused = lines.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rejected"))
    report = reduce(DataFrame.union, reports).join(refused, "table_name", "left").withColumn("n_rejected", F.coalesce("n_rejected", F.lit(0)))
    return report.select("table_name", (F.col("n_loaded") + F.col("n_rejected")).alias("n_lines"), "n_loaded", "n_rejected", "n_nulls")


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is costly to compute and used often.

    It comes from a list of one, as Spark may compute a plain column anew wherever it is used.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def json_number(value: Column) -> Column:
    """A JSON value as a double; null unless it is a number."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))


def parse_predictions(messages: DataFrame) -> DataFrame:
    """Add ``prediction`` (user_id, merchant_id, prob) from the JSON ``payload``, null unless it is usable.

    The whole payload has to be one object with whole numbers as ids and a ``prob`` from 0 to 1.  The
    JSON reader stops after the first value, so the payload is read inside a list and inside an
    object: text behind the value spoils at least one of them.
    """
    read = with_value(messages, "_listed", F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))))
    read = with_value(read, "_held", F.try_parse_json(F.concat(F.lit('{"m":'), "payload", F.lit("}"))))
    listed, held = F.col("_listed"), F.col("_held")
    alone = listed.isNotNull() & held.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()

    def number(name: str) -> Column:
        return json_number(F.try_variant_get(held, f"$.m.{name}", "variant"))

    def whole(name: str) -> Column:
        return F.when(number(name) == F.floor(number(name)), F.try_variant_get(held, f"$.m.{name}", "long"))

    ids, prob = (whole("user_id"), whole("merchant_id")), number("prob")
    usable = alone & ids[0].isNotNull() & ids[1].isNotNull() & prob.between(0, 1)
    prediction = F.when(usable, F.struct(ids[0].alias("user_id"), ids[1].alias("merchant_id"), prob.alias("prob")))
    return with_value(read, "prediction", prediction).drop("_listed", "_held")


def load_published_predictions(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = ("result", "result.hot"), out_dir: str | None = None
) -> DataFrame:
    """The latest published probability of every pair, from the messages on ``channels``.

    Writes it as ``predictions``, and messages that are not usable as ``unusable`` (msg_id, payload).
    """
    out_dir = out_dir or job_dir(spark, "published_predictions")
    messages = parse_predictions(table(spark, data_dir, "channel_messages").where(F.col("channel").isin(list(channels))))
    store_and_reload(spark, messages.where("prediction IS NULL").select("msg_id", "payload"), "unusable_messages", f"{out_dir}/unusable")
    latest = messages.where("prediction IS NOT NULL").groupBy("prediction.user_id", "prediction.merchant_id").agg(
        F.max_by(F.struct("prediction.prob", "msg_id"), F.struct("ts", "msg_id")).alias("last"), F.count(F.lit(1)).alias("n_messages")
    )
    return store_and_reload(spark, latest.select("user_id", "merchant_id", "last.prob", "last.msg_id", "n_messages"), "predictions", f"{out_dir}/predictions")
