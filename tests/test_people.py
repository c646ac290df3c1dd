"""Test entity resolution: matching performer records merge into one person, and conflicting records never do."""

import random
from collections import defaultdict
from itertools import combinations

from popstrata.quality import people
from tests.comparison import assert_rows, collect_rows
from tests.tables import records, write_tables

# The performers in these tests are fictional.
MIRAE = {
    "stage_name": "Mirae",
    "full_name": "Han Mi-rae",
    "native_name": "한미래",
    "birth_date": "1999-04-01",
}


def test_merges_matching_records_and_keeps_conflicting_records_separate(
    spark, tmp_path, lake
):
    idols = records(
        {**MIRAE, "group_name": "Nova", "other_group": "Echo", "gender": "F"},
        {
            "stage_name": "MIRAE ",
            "group_name": "echo",
            "other_group": "Nova",
            "country": "Northland",
        },
        {**MIRAE, "stage_name": "Rae", "full_name": "Han Mirae", "group_name": "Solo"},
        {"stage_name": "Mirae", "group_name": "Other", "country": "Northland"},
        {**MIRAE, "birth_date": "2003-08-09", "group_name": "Young"},
        {
            "stage_name": "Twin",
            "birth_date": "2000-01-01",
            "native_name": "가",
            "group_name": "Duo",
        },
        {
            "stage_name": "Twin",
            "birth_date": "2000-01-01",
            "native_name": "나",
            "group_name": "Duo",
        },
        {"country": "Île"},
    )
    data_dir = write_tables(tmp_path, idols=idols)
    resolved_df = people.idol_identity_resolution(spark, data_dir, lake)
    assert_rows(
        resolved_df.select("line_no", "id_person"),
        enumerate([1, 1, 1, 4, 5, 6, 7, 8], start=1),
    )
    merged_df = lake.read_table(spark, "gold", "dimension_people").filter(
        "id_person = 1"
    )
    assert_rows(
        merged_df.select("n_records", "nom_idol", "gender", "country"),
        [(3, "Mirae", "F", "northland")],
    )
    expected = [("northland", 2, 4, 2 / 6), ("île", 1, 1, 1 / 6), (None, 3, 3, 3 / 6)]
    assert_rows(people.people_by_country(spark, data_dir), expected)


def test_matches_incomplete_duplicates_despite_name_collisions(spark, tmp_path):
    rng, idols, true_labels = random.Random(6), [], []
    for person_id in range(1500):
        stage_name = f"Name{rng.randrange(60)}"
        original = {
            "stage_name": stage_name,
            "full_name": f"Family{rng.randrange(20)} {stage_name}",
            "native_name": chr(0xAC00 + rng.randrange(2000)),
            "birth_date": f"{rng.randint(1985, 2005)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            "group_name": f"Group {person_id // 5}",
            "other_group": f"Unit {rng.randrange(100)}" if person_id % 4 == 0 else None,
        }
        person_records = [original]
        if original["other_group"]:
            null_fields = dict.fromkeys(
                rng.sample(["full_name", "native_name", "birth_date", "other_group"], 2)
            )
            swapped_groups = {
                "group_name": original["other_group"],
                "other_group": original["group_name"],
            }
            person_records.append(
                {
                    **original,
                    **swapped_groups,
                    "stage_name": stage_name.upper(),
                    **null_fields,
                }
            )
        idols += person_records
        true_labels += [person_id] * len(person_records)

    def get_matching_pairs(labels: dict) -> set:
        clusters = defaultdict(list)
        for line_no, label in sorted(labels.items()):
            clusters[label].append(line_no)
        return {
            pair for line_nos in clusters.values() for pair in combinations(line_nos, 2)
        }

    resolved_df = people.idol_identity_resolution(
        spark, write_tables(tmp_path, idols=records(*idols))
    )
    predicted_pairs = get_matching_pairs(
        dict(collect_rows(resolved_df.select("line_no", "id_person")))
    )
    true_pairs = get_matching_pairs(dict(enumerate(true_labels, start=1)))
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
