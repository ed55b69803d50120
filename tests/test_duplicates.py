"""Matching records of one person. All names and contacts are made up for the tests."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlparse

from slot_planner import replicate
from slot_planner.plans.schedules import build_deduplicated_schedule
from slot_planner.queries.roster import fuzzy_person_match
from slot_planner.roster.matching import match_people
from slot_planner.sources.tables import ROSTER_COLUMNS, read_table
from tests.helpers import row_multiset, read_rows, table

HOME = {"address": "1 Elm Way", "zip": "01234", "company_name": "Works"}
OFFICE = {"phone1": "010-555-0900", "zip": "55555", "company_name": "Office"}


def make_record(label, first_name, last_name, **contacts):
    """Build a roster record with its ground-truth label in ``web``, a column that matching ignores."""
    return {"web": label, "first_name": first_name, "last_name": last_name, **contacts}


def labels_by_person(matched_df):
    people = defaultdict(list)
    for row in matched_df.collect():
        people[row.person_id] += [row.web] * row.listings
    return sorted(sorted(labels) for labels in people.values())


def test_matches_duplicates_without_merging_distinct_people(spark, either_size):
    shared_phone_rows = [
        make_record(f"clerk {n}", "Clerk", n * 6, address=f"{n} Oak Way", **OFFICE)
        for n in ascii_lowercase
    ]
    rows = [
        make_record(
            "marit",
            "Marit",
            "Olmqvist",
            email="marit@mail.example",
            phone1="010-555-0101",
        ),
        make_record("marit", "MÁRIT", "Olmqist", email=" Marit@mail.example"),
        make_record(
            "marit", "Olmqvist", "Mairt", phone1="010-555-0102", phone2="010.555.0101"
        ),
        make_record("marit", "Marit", "Olmqvist", phone2="0105550102", **HOME),
        make_record(
            "marit",
            "Marit",
            "Olmkvist",
            **{**HOME, "zip": "1234", "company_name": "Mill"},
        ),
        make_record(
            "her husband", "Torvald", "Olmqvist", phone1="010-555-0101", **HOME
        ),
        make_record(
            "her namesake",
            "Marit",
            "Olmqvist",
            email="other@mail.example",
            phone1="000-000-0000",
        ),
        make_record("either of them", None, "Olmqvist", phone1="010-555-0101"),
        make_record("ilse", "Ilse", None, email="ilse@mail.example"),
        make_record("ilse", None, "Brandvold", email="ilse@mail.example"),
        make_record("twin tim", "Tim", "Varga", phone1="010-555-0103"),
        make_record("twin tom", "Tom", "Varga", phone1="010-555-0103"),
        make_record("clerk a", "Clerk", "aaaaaa", address="A OAK WAY", **OFFICE),
        make_record("clerk a", "Clerk", "aaaaaa", address="9 Far Way", **OFFICE),
        make_record("tenant a", "Tenant", "aaaaaa", address="1 Tower Way", **OFFICE),
        make_record(
            "tenant a",
            "Tenant",
            "aaaaaa",
            address="1 Tower Way",
            zip="55555",
            company_name="Other",
        ),
        *(
            make_record(f"tenant {n}", "TENANT", n * 6, address="1 Tower Way", **OFFICE)
            for n in ascii_lowercase
        ),
        *shared_phone_rows,
        *[make_record("blank", None, None)] * 3,
    ]
    expected = sorted(
        [label] * count for label, count in Counter(row["web"] for row in rows).items()
    )
    assert labels_by_person(match_people(table(spark, rows, "employees"))) == expected


def test_unrelated_people_sharing_a_phone_do_not_affect_matches(spark):
    rng, rows = random.Random(0), []
    for num_unrelated in (0, 2, 21, 10_000):
        office = {"phone1": f"010-55{num_unrelated:05}", "company_name": "Works"}
        names = [("Marit", "Olmqvist"), ("Marit", "Olmqist"), (None, "Olmqvist")]
        rows += [
            make_record(f"marit among {num_unrelated}", *name, **office)
            for name in names
        ]
        for i in range(num_unrelated):
            name = ("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2))
            rows.append(
                make_record(f"stranger {i} of {num_unrelated}", *name, **office)
            )
    expected = sorted(
        [label] * count for label, count in Counter(row["web"] for row in rows).items()
    )
    assert labels_by_person(match_people(table(spark, rows, "employees"))) == expected


def test_name_variants_are_not_materialized_for_household_members(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    names = [
        ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(2)]
        for _ in range(6000)
    ]
    households = [
        {"address": f"{i} Elm Way", "zip": "01234", "phone1": f"010-555-{i:04}"}
        for i in range(2000)
    ]
    rows = [
        make_record(str(i), *name, **households[i // 3]) for i, name in enumerate(names)
    ]

    def get_stored_bytes():
        directories = (
            tmp_path,
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path),
        )
        return sum(
            file.stat().st_size
            for directory in directories
            for file in directory.rglob("part-*")
        )

    monkeypatch.setattr("slot_planner.scratch.shared_folder", lambda _: str(tmp_path))
    bytes_before = get_stored_bytes()
    assert match_people(table(spark, rows, "employees")).filter(
        "keeps_slot"
    ).count() == len(rows)
    assert 0 < get_stored_bytes() - bytes_before < 200 * len(rows)


def test_two_shared_contacts_tolerate_more_typos_without_merging_siblings(spark):
    family = {"email": "family@mail.example", "phone1": "010-555-0101", **HOME}
    rows = [
        make_record("john", "John", "Brandvold", **family),
        make_record("john", "Jhon", "Brandvold", **family),
        make_record("torvald", "Torvald", "Brandvold", **family),
        make_record("torvald", "Torvlad", "Brandvod", **family),
        make_record("one contact only", "Torwald", "Brandwold", phone1="010-555-0101"),
        *(
            make_record(f"twin {name}", name, "Brandvold", **family)
            for name in ("Amy", "May", "Tim", "Tom")
        ),
    ]
    expected = sorted(
        [label] * count for label, count in Counter(row["web"] for row in rows).items()
    )
    assert labels_by_person(match_people(table(spark, rows, "employees"))) == expected


def test_many_misspellings_sharing_a_phone_resolve_to_one_person(spark):
    names = [("Marit", f"Olm{letter}vist") for letter in ascii_lowercase]
    names += [(f"Ma{letter}it", "Olmqvist") for letter in ascii_lowercase]
    rows = [make_record("marit", *name, phone1="010-555-0101") for name in names]
    assert labels_by_person(match_people(table(spark, rows, "employees"))) == [
        ["marit"] * len(rows)
    ]


def test_most_complete_record_with_a_city_keeps_the_slot(spark):
    rows = [
        make_record(
            "no city",
            "Ilse",
            "Brandvold",
            email="ilse@mail.example",
            phone1="010-555-0101",
            **HOME,
        ),
        make_record("sparse", "Ilse", "Brandvold", email="ilse@mail.example", city="A"),
        make_record(
            "best",
            "Ilse",
            "Brandvold",
            email="ilse@mail.example",
            city="B",
            zip="01234",
        ),
    ]
    matched_df = match_people(table(spark, rows + rows[:1], "employees"))
    assert row_multiset(
        matched_df.filter("keeps_slot"), "web", "listings", "person_rows"
    ) == {("best", 1, 4): 1}


def test_every_row_belongs_to_exactly_one_person(spark, odd_dir):
    matched_rows = fuzzy_person_match(spark, odd_dir).collect()
    roster_counts = Counter(
        tuple(row.values()) for row in read_rows(odd_dir, "employees")
    )
    assert {
        row[: len(ROSTER_COLUMNS)]: row.listings for row in matched_rows
    } == roster_counts
    assert len(matched_rows) == len(roster_counts)
    assert sorted(row.person_id for row in matched_rows if row.keeps_slot) == sorted(
        {row.person_id for row in matched_rows}
    )
    assert (
        sum(row.person_rows for row in matched_rows if row.keeps_slot)
        == roster_counts.total()
    )


def test_detects_duplicates_injected_into_sample_roster(spark, data_root):
    rng = random.Random(5)
    rows = [
        row | {"web": str(i)}
        for i, row in enumerate(read_rows(data_root / "sf0.01", "employees"))
    ]
    duplicates = []
    for row in rng.sample([row for row in rows if row["last_name"]], 600):
        name = row["last_name"]
        pos = rng.randrange(len(row["last_name"]))
        misspelt = name[:pos] + rng.choice(["", "q", name[pos] * 2]) + name[pos + 1 :]
        contacts = [
            {"email": f"new{row['web']}@mail.example"},
            {"phone1": None, "phone2": None},
            {"address": None},
        ]
        overrides = rng.sample(contacts, 2)
        duplicates.append(row | {"last_name": misspelt} | overrides[0] | overrides[1])

    matched_rows = match_people(table(spark, rows + duplicates, "employees")).collect()
    person_ids_by_label = defaultdict(set)
    first_names_by_person = defaultdict(set)
    for row in matched_rows:
        person_ids_by_label[row.web].add(row.person_id)
        first_names_by_person[row.person_id] |= (
            {row.first_name.lower()} if row.first_name else set()
        )
    assert sum(
        len(person_ids_by_label[row["web"]]) == 1 for row in duplicates
    ) > 0.93 * len(duplicates)
    assert sum(len(names) > 1 for names in first_names_by_person.values()) <= 3


def test_roster_replication_does_not_change_deduplicated_schedule(spark, odd_dir):
    roster_df = read_table(spark, odd_dir, "employees")
    assert row_multiset(
        build_deduplicated_schedule(replicate(roster_df, 3).drop("copy_id"))
    ) == row_multiset(build_deduplicated_schedule(roster_df))
