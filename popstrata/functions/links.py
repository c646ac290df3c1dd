"""Extract the statistics API's video key from a video URL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substring_index, when

from popstrata.functions.missing import null_if_empty

# Spark config keys for the video site's hosts, as in <long host>/watch?v=KEY and <short host>/KEY.
LONG_HOST_SETTING = "spark.popstrata.links.longHost"
DEFAULT_LONG_HOST = "tube.example"
SHORT_HOST_SETTING = "spark.popstrata.links.shortHost"
DEFAULT_SHORT_HOST = "tb.example"


def _select_by_host(link: Column, long_value: Column, short_value: Column) -> Column:
    conf = SparkSession.active().conf
    is_long = link.contains(conf.get(LONG_HOST_SETTING, DEFAULT_LONG_HOST))
    is_short = link.contains(conf.get(SHORT_HOST_SETTING, DEFAULT_SHORT_HOST))
    return when(is_long, long_value).when(is_short, short_value)


def link_form(col_name: str) -> Column:
    """Classify the link in a column as ``long``, ``short``, ``missing`` or ``other``."""
    link = col(col_name)
    return (
        _select_by_host(link, lit("long"), lit("short"))
        .when(link.isNull(), "missing")
        .otherwise("other")
    )


def extract_link_key(col_name: str) -> Column:
    """Extract the text after a long link's last ``v=`` or a short link's last ``/``; return null if there is none.

    Trailing URL parameters are preserved, because responses were requested and landed under this exact key.
    """
    link = col(col_name)
    return null_if_empty(
        _select_by_host(
            link, substring_index(link, "v=", -1), substring_index(link, "/", -1)
        )
    )


def strip_url_parameters(key: Column | str) -> Column:
    """Truncate a link key at the first ``&``, ``?`` or ``#``; return null if the result is empty."""
    return null_if_empty(regexp_extract(key, r"\A[^&?#]*", 0))
