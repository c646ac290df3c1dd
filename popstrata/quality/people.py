"""Entity resolution for performer records: a person in two groups often has a separate record for each.

No single column identifies a person, since names are widely shared and secondary records are incomplete.
Records are linked when they match on a combination of attributes that different people rarely share,
provided no conflicting attribute shows them to be different people.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from popstrata.catalogue import TableCatalog
from popstrata.functions.dates import parse_iso_date
from popstrata.functions.names import normalize_alphanumeric, normal_form
from popstrata.operators.combine import lookup_join
from popstrata.operators.graph import connected_components
from popstrata.operators.ranking import with_share
from popstrata.session import checkpoint
from popstrata.sources.lake import Lake

# Two records are linked if they match on every attribute of any one rule. "group" is either of a record's groups,
# and "both_groups" is the unordered pair.
MATCH_RULES = (
    ("born", "full", "native"),
    ("born", "stage", "full"),
    ("born", "stage", "native"),
    ("group", "born", "stage"),
    ("group", "born", "full"),
    ("group", "born", "native"),
    ("group", "stage", "full"),
    ("group", "stage", "native"),
    ("group", "full", "native"),
    ("both_groups", "stage"),
)
# Different non-null values for any of these attributes rule out a match. Romanized names vary too much to include.
CONFLICT_ATTRIBUTES = ("born", "native", "gender")

_TEXT_ATTRIBUTES = {
    "stage": "stage_name",
    "full": "full_name",
    "native": "native_name",
    "gender": "gender",
    "main_group": "group_name",
    "second_group": "other_group",
}


def _hash_if_complete(columns: Sequence[str], salt: int = 0) -> Column:
    """Hash the column values with ``salt``, returning null if any value is null."""
    is_complete = reduce(and_, (col(name).isNotNull() for name in columns))
    return when(is_complete, xxhash64(lit(salt), *columns))


def _hash_attributes(idols: DataFrame) -> DataFrame:
    """Normalize and hash each record's attributes, preserving nulls. Hashes suffice because only equality matters."""
    normalized_df = idols.select(
        "line_no",
        parse_iso_date("birth_date").alias("born"),
        *(
            normalize_alphanumeric(source_col).alias(attr)
            for attr, source_col in _TEXT_ATTRIBUTES.items()
        ),
    )
    return normalized_df.withColumns(
        {attr: _hash_if_complete([attr]) for attr in ("born", *_TEXT_ATTRIBUTES)}
    )


def _match_keys(attributes: DataFrame) -> DataFrame:
    """Generate each record's match keys, one per row, for the rules whose attributes are all non-null."""
    groups = array_sort(
        array_distinct(array_compact(array("main_group", "second_group")))
    )
    both_groups = when(array_size(groups) == 2, groups)
    exploded_df = attributes.select(
        "*", both_groups.alias("both_groups"), explode_outer(groups).alias("group")
    )
    match_keys = array(
        *(
            _hash_if_complete(rule, rule_index)
            for rule_index, rule in enumerate(MATCH_RULES)
        )
    )
    return exploded_df.select(
        "line_no", *CONFLICT_ATTRIBUTES, explode(match_keys).alias("clue")
    ).filter("clue IS NOT NULL")


def _has_conflict() -> Column:
    """Return an aggregate expression that is true if any of `CONFLICT_ATTRIBUTES` has differing non-null values."""
    return coalesce(
        greatest(*(F.min(attr) != F.max(attr) for attr in CONFLICT_ATTRIBUTES)),
        lit(False),
    )


def assign_person_ids(idols: DataFrame) -> DataFrame:
    """Map each ``line_no`` to ``id_person``, the lowest ``line_no`` among the records of the same person."""
    attributes = checkpoint(_hash_attributes(idols))
    match_keys = _match_keys(attributes)
    shared_keys = (
        match_keys.groupBy("clue")
        .agg(
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            _has_conflict().alias("mixed"),
        )
        .filter("first < last AND NOT mixed")
    )
    edges = lookup_join(match_keys, shared_keys, "clue", "inner").selectExpr(
        "line_no AS node", "first AS neighbour"
    )
    components = checkpoint(
        connected_components(
            attributes.select("line_no", *CONFLICT_ATTRIBUTES), edges, "line_no"
        )
    )

    # An incomplete record can transitively link two different people. Split such components by CONFLICT_ATTRIBUTES.
    conflicts = (
        components.groupBy("component")
        .agg(_has_conflict().alias("mixed"))
        .filter("mixed")
    )
    clusters = lookup_join(components, conflicts, "component").withColumn(
        "part", when(col("mixed"), struct(*CONFLICT_ATTRIBUTES))
    )
    person_key = ["component", "part"]
    person_ids = clusters.groupBy(person_key).agg(F.min("line_no").alias("id_person"))
    return lookup_join(clusters, person_ids, person_key).select("line_no", "id_person")


def merge_people(records: DataFrame) -> DataFrame:
    """Merge records into one row per ``id_person``, taking each attribute's first non-null value by ``line_no``."""
    attributes = {
        "nom_idol": col("stage_name"),
        "full_name": col("full_name"),
        "native_name": col("native_name"),
        "birth_date": parse_iso_date("birth_date"),
        "gender": col("gender"),
        "country": normal_form("country"),
    }

    def first_non_null(value: Column) -> Column:
        return min_by(value, when(value.isNotNull(), col("line_no")))

    return records.groupBy("id_person").agg(
        count("*").alias("n_records"),
        *(first_non_null(value).alias(name) for name, value in attributes.items()),
    )


def idol_identity_resolution(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish one merged row per person, and return the resolved person for every Silver record."""
    lake = lake or Lake.fresh(spark)
    idols = checkpoint(TableCatalog(spark, data_dir).silver("idols"))
    person_ids = lake.write_table(assign_person_ids(idols), "gold", "idol_people")
    people = lake.write_table(
        merge_people(idols.join(person_ids, "line_no")), "gold", "dimension_people"
    )
    return lookup_join(person_ids, people, "id_person")


def people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct people, rather than performer records, per country for the map."""
    idols = checkpoint(TableCatalog(spark, data_dir).silver("idols"))
    people = merge_people(idols.join(assign_person_ids(idols), "line_no"))
    country_counts = people.groupBy("country").agg(
        count("*").alias("n_people"), F.sum("n_records").alias("n_records")
    )
    return with_share(country_counts, "n_people", "people_share")
