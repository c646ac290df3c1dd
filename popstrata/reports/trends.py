"""Time-series reports on video counter readings and artist release frequency.

Rows are reduced to daily or weekly grain before window functions run, so the date range bounds each partition's size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    size,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from popstrata import star
from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import utc_day, utc_week, parse_iso_date
from popstrata.functions.names import normal_form
from popstrata.operators.combine import lookup_join, union_all
from popstrata.operators.ordered import OrderedGroups, max_before
from popstrata.operators.ranking import (
    argmax,
    first_per_group,
    last_per_group,
    top_per_group,
)
from popstrata.schemas import GENRES
from popstrata.sources.responses import CALL_ORDER, daily_readings

FIRST_MONTH_DAYS = 30
COVERAGE_PERIODS = (1, 7, 30)
# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
COVERAGE_SKETCH_BITS = 14


def find_view_decreases(readings: DataFrame) -> DataFrame:
    """Return readings with fewer views than the previous reading, along with the peak view count so far."""
    deduplicated = readings.select(
        "response_id", "video_key", "fetched_at", "views"
    ).distinct()
    with_previous = OrderedGroups(deduplicated, ["video_key"], CALL_ORDER).scan(
        previous=max_before(struct(*CALL_ORDER, "views")),
        peak_views=max_before(col("views")),
    )
    decreases = with_previous.filter(col("views") < col("previous.views"))
    return decreases.select(
        *deduplicated.columns,
        col("previous.views").alias("previous_views"),
        "peak_views",
    )


def gains_per_day(readings: DataFrame) -> DataFrame:
    """Return the latest reading per video key and day, with deltas from the previous day that has a reading."""
    video_window = Window.partitionBy("video_key").orderBy("fetch_day")

    def diff_from_previous(col_name: str) -> Column:
        return col(col_name) - lag(col_name).over(video_window)

    days_since = datediff("fetch_day", lag("fetch_day").over(video_window))
    return daily_readings(readings.drop("comments")).select(
        "video_key",
        "fetch_day",
        "views",
        "likes",
        days_since.alias("days_since"),
        diff_from_previous("views").alias("views_gained"),
        diff_from_previous("likes").alias("likes_gained"),
        (diff_from_previous("views") / days_since).alias("views_per_day"),
    )


def monthly_gains_per_company(
    videos: DataFrame, group_records: DataFrame, readings: DataFrame
) -> DataFrame:
    """Sum view gains by month and by each group's company as of the day of the gain.

    The company comes from the group's latest record loaded on or before that day. A boy group and a girl group
    with the same name have separate histories, and each of their distinct companies is credited once. ``standing``
    is ``signed``, or explains a null company: ``no_company`` if the record has none, ``not_yet_listed`` if no
    record has been loaded yet. Videos are deduplicated per artist.
    """
    video_artists = (
        star.with_video_key(videos)
        .select("video_key", normal_form("artist").alias("name"))
        .dropna()
        .distinct()
    )
    gains = (
        gains_per_day(readings)
        .select("video_key", col("fetch_day").alias("day"), "views_gained")
        .dropna()
    )
    artist_gains = lookup_join(video_artists, gains, "video_key", "inner").select(
        "name", "day", "views_gained"
    )
    company_version = struct(
        "loaded_at", "line_no", normal_form("company").alias("company")
    )
    company_history = group_records.select(
        normal_form("name").alias("name"),
        utc_day("loaded_at").alias("day"),
        *(
            when(col("genre") == genre, company_version).alias(dataset)
            for dataset, genre in GENRES.items()
        ),
    )

    name_window = Window.partitionBy("name")
    as_of_records = array_compact(
        array(*(F.max(dataset).over(name_window.orderBy("day")) for dataset in GENRES))
    )
    contract_status = when(size("records") == 0, "not_yet_listed").when(
        isnull("company"), "no_company"
    )
    return (
        union_all([artist_gains, company_history])
        .groupBy("name", "day")
        .agg(
            F.sum("views_gained").alias("views_gained"),
            *(F.max(dataset).alias(dataset) for dataset in GENRES),
        )
        .withColumns(
            {
                "records": as_of_records,
                "is_group": count(coalesce(*GENRES)).over(name_window) > 0,
            }
        )
        .filter("is_group AND views_gained IS NOT NULL")
        .withColumn("company", explode_outer(array_distinct("records.company")))
        .withColumn("standing", contract_status.otherwise("signed"))
        .groupBy(trunc("day", "month").alias("month_start"), "company", "standing")
        .agg(
            count_distinct("name").alias("n_groups"),
            F.sum("views_gained").alias("views_gained"),
        )
    )


def weekly_chart(videos: DataFrame, readings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` listed videos per week by week-over-week view gain, using each week's latest reading."""
    readings_with_week = readings.select(
        "video_key", utc_week("fetched_at").alias("week_start"), *CALL_ORDER, "views"
    )
    previous_week_window = (
        Window.partitionBy("video_key")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        last_per_group(readings_with_week, ["video_key", "week_start"], CALL_ORDER)
        .withColumn(
            "views_gained", col("views") - F.max("views").over(previous_week_window)
        )
        .filter(col("views_gained") > 0)
    )
    video_artists = star.with_video_key(videos).select("video_key", "line_no", "artist")
    gains_with_artist = gains.join(
        first_per_group(video_artists, ["video_key"], ["line_no"]), "video_key"
    )
    chart = top_per_group(
        gains_with_artist, n, ["week_start"], [desc("views_gained"), "video_key"]
    )
    return chart.select(
        "week_start",
        "place",
        "video_key",
        normal_form("artist").alias("artist"),
        "views_gained",
    )


def early_readings(
    videos: DataFrame, readings: DataFrame, n_days: int = FIRST_MONTH_DAYS
) -> DataFrame:
    """Return each video's latest reading within ``n_days`` of its release.

    The range join uses date bins of ``n_days`` days. Each video joins to the daily readings of only two bins,
    regardless of how long its key has been tracked.
    """

    def bin_date(date_col: str) -> Column:
        return floor(unix_date(date_col) / n_days)

    binned_releases = (
        star.with_video_key(videos)
        .select(
            "line_no", "video_key", parse_iso_date("release_date").alias("released")
        )
        .dropna()
        .withColumn(
            "period", explode(sequence(bin_date("released"), bin_date("released") + 1))
        )
    )
    binned_readings = daily_readings(readings.drop("comments")).withColumn(
        "period", bin_date("fetch_day")
    )
    readings_in_range = (
        lookup_join(binned_releases, binned_readings, ["video_key", "period"], "inner")
        .withColumn("age_days", datediff("fetch_day", "released"))
        .filter(col("age_days").between(0, n_days - 1))
        .select("line_no", "video_key", "fetched_at", "age_days", "views", "likes")
    )
    return last_per_group(readings_in_range, ["line_no", "video_key"], ["fetched_at"])


def refresh_coverage(
    readings: DataFrame, periods: tuple[int, ...] = COVERAGE_PERIODS
) -> DataFrame:
    """Estimate, for each day, the distinct video keys read in each trailing window of ``periods`` days.

    One HyperLogLog sketch is built per day and merged into every window that contains that day.
    """
    daily_sketches = readings.groupBy(utc_day("fetched_at").alias("day")).agg(
        hll_sketch_agg(xxhash64("video_key"), COVERAGE_SKETCH_BITS).alias("sketch")
    )
    age = col("age")
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(age < period, col("sketch")))).alias(
            f"approx_keys_{period}d"
        )
        for period in periods
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(periods) - 1)))
        )
        .groupBy(date_add("day", age).alias("fetch_day"))
        .agg(bool_or(age == 0).alias("has_readings"), *estimates)
        .filter("has_readings")
        .drop("has_readings")
    )


def release_gaps_per_artist(videos: DataFrame) -> DataFrame:
    """Return the median and longest gap between release dates for artists with at least two distinct dates."""
    release_days = videos.select(
        normal_form("artist").alias("artist"),
        parse_iso_date("release_date").alias("day"),
    )
    gap = datediff(lead("day").over(Window.partitionBy("artist").orderBy("day")), "day")
    return (
        release_days.dropna()
        .distinct()
        .withColumn("gap", gap)
        .groupBy("artist")
        .agg(
            count("*").alias("n_release_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            argmax("day", "gap").alias("longest_gap_from"),
        )
        .filter(col("n_release_days") > 1)
    )


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings in which a video's view count decreased."""
    return find_view_decreases(TableCatalog(spark, data_dir).readings)


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative counter readings into daily gains per video."""
    return gains_per_day(TableCatalog(spark, data_dir).readings)


def company_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly view gains to each group's point-in-time company rather than its current one."""
    catalog = TableCatalog(spark, data_dir)
    return monthly_gains_per_company(
        catalog.bronze("music_videos"),
        star.union_group_datasets(catalog.bronze),
        catalog.readings,
    )


def weekly_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten videos by views gained in each week."""
    catalog = TableCatalog(spark, data_dir)
    return weekly_chart(catalog.bronze("music_videos"), catalog.readings)


def first_month_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare videos at a similar age, using their latest reading within 30 days of release."""
    catalog = TableCatalog(spark, data_dir)
    return early_readings(catalog.silver("music_videos"), catalog.readings)


def approx_refresh_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 1-, 7- and 30-day count of distinct videos with valid statistics."""
    return refresh_coverage(TableCatalog(spark, data_dir).readings)


def release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each artist's release cadence and longest gap between releases."""
    return release_gaps_per_artist(TableCatalog(spark, data_dir).bronze("music_videos"))
