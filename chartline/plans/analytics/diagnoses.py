"""Diagnosis aggregations based on the latest version of each event."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from chartline.functions.conditions import distinct_codes
from chartline.functions.dates import week_start
from chartline.operators.ranking import top_n_per_group
from chartline.operators.unnest import explode_sides
from chartline.operators.versions import get_latest_events
from chartline.schemas import LEVELS, MONTH, SIDES
from chartline.sources import lake
from chartline.workspace import checkpoint

_ROLLUP_LEVELS = ("total", *LEVELS)
_CODE_COLUMNS = tuple(f"{level}_code" for level in LEVELS)

_CHAPTERS_PER_CHUNK = 1000


def roll_up_codes(deliveries: DataFrame) -> DataFrame:
    """Count mentions and events per tenant and side at the total, chapter, block and leaf levels.

    Each event's code paths are sorted, so a path starts a new branch when its prefix differs from
    the previous one. Counting branch starts yields distinct event counts without another shuffle
    of event ids, and lets every subtotal be summed from the leaf rows.
    """

    def sorted_code_paths(side: str) -> Column:
        codes = transform(
            array_compact(f"event.{side}"),
            lambda condition: array(*(condition[level]["code"] for level in LEVELS)),
        )
        return sort_array(codes).alias(side)

    def is_first_in_branch(depth: int) -> Column:
        previous = get("paths", col("pos") - 1)
        return ~F.slice("path", 1, depth).eqNullSafe(F.slice(previous, 1, depth))

    leaf_counts = (
        get_latest_events(deliveries, *map(sorted_code_paths, SIDES))
        .select("tenantId", explode_sides(paths=col))
        .select("*", posexplode("paths").alias("pos", "path"))
        .withColumns(
            {name: get("path", index) for index, name in enumerate(_CODE_COLUMNS)}
        )
        .groupBy("tenantId", "side", *_CODE_COLUMNS)
        .agg(
            count("*").alias("mentions"),
            *(
                count_if(is_first_in_branch(depth)).alias(name)
                for depth, name in enumerate(_ROLLUP_LEVELS)
            ),
        )
    )
    grouping_sets = [
        ("tenantId", "side", *_CODE_COLUMNS[:depth])
        for depth in range(len(_ROLLUP_LEVELS))
    ]
    depth = sum(1 - grouping(name) for name in _CODE_COLUMNS)
    totals = leaf_counts.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        lit(list(_ROLLUP_LEVELS))[depth].alias("level"),
        F.sum("mentions").alias("mentions"),
        array(*map(F.sum, _ROLLUP_LEVELS))[depth].alias("events"),
    )
    return totals.select(
        "tenantId", "side", "level", *_CODE_COLUMNS, "mentions", "events"
    )


def rank_diagnoses(
    deliveries: DataFrame, code_book: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top leaf codes per tenant and month, with their share of diagnosed events."""
    group_cols = ("tenantId", *MONTH)
    counts = _count_codes(deliveries, "leaf", *group_cols).filter(
        col("mes").isNotNull()
    )
    # The window runs over pre-aggregated rows: one per code rather than one per event.
    share = col("events") / F.sum("first_of_events").over(
        Window.partitionBy(*group_cols)
    )
    order_by = [desc("events"), "leaf_code"]
    top_codes = top_n_per_group(
        counts.withColumn("share", share), group_cols, order_by, top_n, "place"
    )
    return top_codes.join(
        code_book.select("leaf_code", "leaf_title"), "leaf_code", "left"
    ).select(*group_cols, "place", "leaf_code", "leaf_title", "events", "share")


def compute_chapter_trends(deliveries: DataFrame) -> DataFrame:
    """Count monthly events per tenant and chapter, with prior-period and year-to-date totals."""
    counts = _count_codes(deliveries, "chapter", "tenantId", *MONTH).filter(
        col("mes").isNotNull()
    )
    month_index = col("ano") * 12 + col("mes")
    trend_window = Window.partitionBy("tenantId", "chapter_code").orderBy(month_index)
    ytd_window = Window.partitionBy("tenantId", "chapter_code", "ano").orderBy("mes")

    def lagged_events(months: int) -> Column:
        return coalesce(
            F.sum("events").over(trend_window.rangeBetween(-months, -months)), lit(0)
        )

    return counts.select(
        "tenantId",
        "chapter_code",
        *MONTH,
        "events",
        lagged_events(1).alias("previous_month"),
        lagged_events(12).alias("previous_year"),
        F.sum("events").over(ytd_window).alias("year_to_date"),
    ).withColumn("month_ratio", try_divide("events", "previous_month"))


def chapter_counts(deliveries: DataFrame) -> DataFrame:
    """Count events per observed tenant-chapter pair, with the tenant's total diagnosed events."""
    counts = _count_codes(deliveries, "chapter", "tenantId").filter(
        col("tenantId").isNotNull()
    )
    tenant_events = F.sum("first_of_events").over(Window.partitionBy("tenantId"))
    return counts.withColumn("tenant_events", tenant_events)


def compare_case_mix(deliveries: DataFrame) -> DataFrame:
    """Compare each tenant's share of events per chapter with that of all other tenants."""
    counts = checkpoint(chapter_counts(deliveries))
    chapters = counts.groupBy("chapter_code").agg(
        F.sum("events").alias("chapter_events")
    )
    # Each tenant gets a row for every chapter. Chapter codes come from senders and have unbounded
    # cardinality, so they are joined in chunks of bounded size.
    num_chunks = chapters.count() // _CHAPTERS_PER_CHUNK + 1
    chapter_chunks = chapters.groupBy(
        pmod(F.hash("chapter_code"), lit(num_chunks)).alias("lot")
    ).agg(collect_list(struct(*chapters.columns)).alias("chapters"))
    total_events = counts.agg(F.sum("first_of_events")).scalar()
    tenant_chapters = (
        counts.select("tenantId", "tenant_events")
        .distinct()
        .withColumn("lot", explode(sequence(lit(0), lit(num_chunks - 1))))
        .join(chapter_chunks, "lot")
        .select("tenantId", "tenant_events", inline("chapters"))
        .join(counts.drop("tenant_events"), ["tenantId", "chapter_code"], "left")
        .fillna(0, "events")
    )
    others_share = try_divide(
        col("chapter_events") - col("events"), total_events - col("tenant_events")
    )
    return tenant_chapters.select(
        "tenantId",
        "chapter_code",
        "events",
        (col("events") / col("tenant_events")).alias("share"),
        others_share.alias("others_share"),
    ).withColumn("ratio", try_divide("share", "others_share"))


def find_spikes(
    deliveries: DataFrame, lookback_weeks: int = 8, factor: int = 3, min_events: int = 3
) -> DataFrame:
    """Find weeks in which a block's event count exceeds `factor` times its trailing mean.

    A week is evaluated only if the feed had events in every week of the lookback window.
    """
    events = get_latest_events(
        deliveries, distinct_codes("diagnosis", "block").alias("blocks")
    )
    # Also count every event under a null sentinel block, whose rows mark the weeks with any event.
    weekly_counts = (
        events.filter(col("event_date").isNotNull())
        .withColumn("block_code", explode(array_append("blocks", lit(None))))
        .groupBy("block_code", week_start(col("event_date")).alias("week_start"))
        .agg(count("*").alias("events"), count_distinct("tenantId").alias("tenants"))
    )
    lookback_window = (
        Window.partitionBy("block_code")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    active_weeks = when(col("block_code").isNull(), count("*").over(lookback_window))
    with_baseline = (
        weekly_counts.withColumn(
            "baseline",
            coalesce(F.sum("events").over(lookback_window), lit(0)) / lookback_weeks,
        )
        .withColumn("active_weeks", active_weeks)
        .withColumn(
            "active_weeks", F.max("active_weeks").over(Window.partitionBy("week_start"))
        )
    )
    return with_baseline.filter(
        col("block_code").isNotNull()
        & (col("active_weeks") == lookback_weeks)
        & (col("events") >= min_events)
        & (col("events") > factor * col("baseline"))
    ).select("block_code", "week_start", "events", "baseline", "tenants")


def diagnosis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tenant's conditions at every level of the code hierarchy, for drill-down.

    `level` distinguishes subtotals from rows with a missing code. Mentions are additive across
    levels. Event counts are not, since one event may have several codes in a chapter.
    """
    return roll_up_codes(
        lake.deliveries(spark, data_dir, without=("book", "version", "title"))
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten leaf codes by event count per tenant and month, with code book titles.

    Serves as the summary page of a monthly report. Ties are broken by ascending code.
    """
    return rank_diagnoses(
        lake.deliveries(spark, data_dir), lake.code_book(spark, data_dir)
    )


def chapter_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's monthly events per chapter month over month and year over year.

    The first comparison shows growth, and the second shows whether that growth is seasonal.
    """
    return compute_chapter_trends(lake.deliveries(spark, data_dir))


def tenant_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tenant's share of events per chapter with that of all other tenants.

    A ratio well above 1 indicates a disease category that is unusually common for that tenant.
    """
    return compare_case_mix(lake.deliveries(spark, data_dir))


def weekly_diagnosis_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List weeks in which a block's event count exceeded three times its trailing eight-week mean.

    A spike across many tenants suggests an outbreak; a single-tenant spike suggests a local cause.
    """
    return find_spikes(lake.deliveries(spark, data_dir))


def _count_codes(deliveries: DataFrame, level: str, *group_cols: str) -> DataFrame:
    """Count events per group and diagnosis code.

    `first_of_events` counts the events that list the code first, so summing it gives a group's
    total diagnosed events without a second pass.
    """
    code_col = f"{level}_code"
    events = get_latest_events(
        deliveries, distinct_codes("diagnosis", level).alias("codes")
    )
    return (
        events.select(*group_cols, posexplode("codes").alias("pos", code_col))
        .groupBy(*group_cols, code_col)
        .agg(
            count("*").alias("events"),
            count_if(col("pos") == 0).alias("first_of_events"),
        )
    )
