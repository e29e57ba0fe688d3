"""The 22-column audit report: row numbering, text formatting and column order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refwatch.functions.text import pack_text, title_case
from refwatch.functions.times import format_wall_clock

REPORT_COLUMNS = (
    "referral_details_id",
    "referral_id",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
    "updated_at",
    "reward_granted_at",
    "is_business_logic_valid",
)


def add_row_id(df: DataFrame, order_col: str, name: str = "referral_details_id") -> DataFrame:
    """Number rows 1..N without gaps in stored order, without a single-task window.

    ``order_col`` is a struct (file, pos) or (file, block, pos), whose ``pos``
    runs without gaps inside a file or block.  Each one's row count becomes an
    offset through a window over the small table of files, and a row's number
    is that offset plus its distance from the first ``pos``.  That small table
    is sent to all tasks, so the rows stay where they are.
    """
    o = F.col(order_col)
    has_block = "block" in df.schema[order_col].dataType.fieldNames()
    tagged = df.withColumn("_bucket", F.struct(o["file"], o["block"]) if has_block else F.struct(o["file"]))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"), F.min(o["pos"]).alias("_first"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + o["pos"] - F.col("_first") + 1
    return tagged.join(F.broadcast(offsets), "_bucket").withColumn(name, number.cast("bigint")).drop("_bucket", "_first", "_offset")


def blank(c: Column) -> Column:
    """Null and the text ``nan`` become the empty string."""
    return F.coalesce(F.when(c != "nan", c), F.lit(""))


def _wall(c: str) -> Column:
    return F.coalesce(format_wall_clock(F.col(c)), F.lit(""))


def format_report(evaluated: DataFrame, extra: tuple[str, ...] = (), ordered: bool = True) -> DataFrame:
    """Project evaluated, numbered referrals to the report columns, ordered by row id.

    ``ordered=False`` skips the global sort; jobs that first store the
    report sort the stored table instead, because a global sort samples its
    input, which would compute the whole audit twice.
    """
    out = evaluated.select(
        F.col("referral_details_id"),
        blank(F.col("referral_id")).alias("referral_id"),
        blank(title_case(F.col("referral_source"))).alias("referral_source"),
        blank(F.col("referral_source_category")).alias("referral_source_category"),
        _wall("referral_at_local").alias("referral_at"),
        blank(F.col("referrer_id")).alias("referrer_id"),
        blank(F.col("referrer_name")).alias("referrer_name"),
        blank(F.col("referrer_phone_number")).alias("referrer_phone_number"),
        blank(F.col("referrer_homeclub")).alias("referrer_homeclub"),
        blank(F.col("referee_id")).alias("referee_id"),
        blank(F.col("referee_name")).alias("referee_name"),
        blank(F.col("referee_phone")).alias("referee_phone"),
        blank(title_case(F.col("referral_status"))).alias("referral_status"),
        F.coalesce(F.col("num_reward_days").try_cast("bigint"), F.lit(0)).cast("bigint").alias("num_reward_days"),
        blank(F.col("transaction_id")).alias("transaction_id"),
        blank(title_case(F.col("transaction_status"))).alias("transaction_status"),
        _wall("transaction_at_local").alias("transaction_at"),
        blank(F.col("transaction_location")).alias("transaction_location"),
        blank(title_case(F.col("transaction_type"))).alias("transaction_type"),
        _wall("updated_at_local").alias("updated_at"),
        _wall("reward_log_at_local").alias("reward_granted_at"),
        F.col("is_business_logic_valid"),
        *[F.col(c) for c in extra],
    )
    return out.orderBy("referral_details_id") if ordered else out


_HASHES = (
    "referral_id",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referee_id",
    "referee_name",
    "referee_phone",
    "transaction_id",
)


def pack_hashes(report: DataFrame) -> DataFrame:
    """A report with ids and hashes as ``pack_text`` makes them, for steps that send whole rows between executors."""
    return report.withColumns({c: pack_text(F.col(c)) for c in _HASHES if c in report.columns})


_TIMES = ("referral_at", "transaction_at", "updated_at", "reward_granted_at")
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Stands for "no hash here"; text that would read the same is left in its column.
_NO_HASH = b"\x00" * 16


def pack_rows(report: DataFrame) -> DataFrame:
    """A report with all its hashes in one column and its times as numbers, so that whole rows take the least room.

    Whatever is no such hash or time stays in its own column, so
    ``unpack_rows`` gives back exactly the same report.
    """
    hashes, times = ([c for c in names if c in report.columns] for names in (_HASHES, _TIMES))
    is_hash = {c: F.col(c).rlike(r"^[0-9a-f]{32}\z") & (F.col(c) != _NO_HASH.hex()) for c in hashes}
    is_time = {c: F.col(c).rlike(_TIME_PATTERN) for c in times}
    together = F.concat(*[F.when(is_hash[c], F.unhex(c)).otherwise(F.lit(_NO_HASH)) for c in hashes])
    digits = {f"_{c}": F.when(is_time[c], F.translate(c, "- :", "").cast("bigint")) for c in times}
    rest = {c: F.when(~found, F.col(c)) for c, found in (is_hash | is_time).items()}
    return report.withColumns({"_hashes": together, **digits, **rest})


def unpack_rows(packed: DataFrame) -> DataFrame:
    """The report that ``pack_rows`` packed."""
    hashes, times = ([c for c in names if c in packed.columns] for names in (_HASHES, _TIMES))
    texts = {}
    for i, c in enumerate(hashes):
        part = F.substring("_hashes", 16 * i + 1, 16)
        texts[c] = F.coalesce(F.col(c), F.when(part != F.lit(_NO_HASH), F.lower(F.hex(part))))
    for c in times:
        digits = F.lpad(F.col(f"_{c}").cast("string"), 14, "0")
        texts[c] = F.coalesce(F.col(c), F.regexp_replace(digits, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6"))
    return packed.withColumns(texts).drop("_hashes", *[f"_{c}" for c in times])


def in_row_order(report: DataFrame) -> DataFrame:
    """A report ordered by row id; its rows are packed while they are sorted."""
    return unpack_rows(pack_rows(report).orderBy("referral_details_id"))
