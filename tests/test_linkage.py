"""Tests for student record linkage on synthetic data with known identities."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from rollbook import Records
from rollbook.quality import link_student_records, person_transcripts
from tests.support.college import FALL_23, values

_SYLLABLES = [consonant + vowel for consonant, vowel in product("bdgklmnprs", "aeiou")]
BORN, HOME = date(2001, 2, 3), "+999 555 0101"


def apply(
    college, first, last, birth_date=None, card=None, typed=None, **fields
) -> int:
    """Add a student with one application; ``typed`` overrides the names on the application."""
    student = college.add("students", first_name=first, last_name=last, campus_id=card)
    names = dict(zip(["first_name", "last_name"], typed or (first, last)))
    college.add(
        "applications", student_id=student, birth_date=birth_date, **names, **fields
    )
    return student


def groups(linked_df, column: str) -> list[list[int]]:
    students_by_group = defaultdict(list)
    for student, group in values(linked_df.dropna(subset=column), "student_id", column):
        students_by_group[group].append(student)
    return sorted(members for members in students_by_group.values() if len(members) > 1)


def get_linked_pairs(linked_df, column: str) -> set[tuple[int, int]]:
    return {
        pair
        for members in groups(linked_df, column)
        for pair in combinations(members, 2)
    }


def test_shared_contact_links_same_person_but_not_relatives(spark, college):
    long_name = "".join(_SYLLABLES)
    apply(college, "Phillipa", "Roe", BORN, phone=HOME)
    apply(college, "FÍLIPPA ", "Married", date(2001, 3, 2), phone="999-555-0101")
    apply(college, "Twin", "Roe", BORN, phone=HOME, typed=("Roe", "Twin"))
    apply(college, "Triplet", "Roe", BORN, phone=HOME, typed=("Roe", "Triplet"))
    apply(college, "Phillipa", "Roe", date(1970, 5, 5), phone=HOME)
    apply(college, "Bo", "Poe", email="BO@mail.example")
    apply(
        college,
        "Bo",
        "Poe",
        date(1900, 1, 1),
        email="bo@mail.example ",
        typed=("Poe", "Bo"),
    )
    apply(college, long_name, "Long", BORN, email="long@mail.example")
    apply(
        college,
        long_name[:50] + long_name[51:],
        "Other",
        BORN,
        email="long@mail.example",
    )
    apply(college, "Ida", "Short", BORN, email="short@mail.example")
    apply(college, "Ada", "Short", BORN, email="short@mail.example")
    apply(college, "Before", "Quill", BORN, email="quill@mail.example")
    apply(college, "After", "Quill", BORN, email="quill@mail.example")
    college.deliver(1, "students.csv", "12,After,Quill,,", "99,After,Quill,,")
    college.tables["applications"] *= 2

    linked_df = link_student_records(spark, college.save())

    assert linked_df.count() == 13
    assert groups(linked_df, "match_id") == [[1, 2], [6, 7], [8, 9], [12, 13]]


def test_names_alone_placeholders_and_office_contacts_do_not_link(spark, college):
    for _ in range(2):
        apply(college, "Ann", "Lee")
        apply(
            college,
            "Ann",
            "Lee",
            date(1900, 1, 1),
            email="none@mail.example",
            phone="0000000",
        )
        apply(college, "Ann", "Lee", email="desk@office.example", phone=HOME)
        apply(college, None, None, BORN, email="blank@mail.example", postcode="Q1")
        apply(college, "NULL", "NULL", BORN, postcode="")
    for syllable in _SYLLABLES[:19]:
        apply(college, syllable, "Visitor", email="desk@office.example", phone=HOME)
    for year in (1970, 1985, 2000):
        apply(college, "Ann", "Lee", date(year, 1, 1), email="small@office.example")

    assert groups(link_student_records(spark, college.save()), "person_id") == []


def test_personal_attributes_link_only_when_combination_is_rare(spark, college):
    apply(college, "Uvo", "Xant", date(1990, 1, 2))
    apply(college, "uvo", "Xánt", date(1990, 1, 2))
    apply(college, "Ixa", "Before", date(1991, 3, 4), postcode="Q00-17")
    apply(college, "Ixa", "After", date(1991, 3, 4), postcode="q00 17")
    apply(college, "Ixa", "Elsewhere", date(1991, 3, 4), postcode="Q00-18")
    for days, syllable in enumerate(_SYLLABLES[:10]):
        apply(college, "Mara", "Nilo", BORN + timedelta(max(days - 1, 0)))
        apply(college, syllable, "Peer", BORN)

    assert groups(link_student_records(spark, college.save()), "match_id") == [
        [1, 2],
        [3, 4],
    ]


def test_campus_ids_and_matches_link_transitively_except_high_frequency_ids(
    spark, college
):
    apply(college, "Ada", "Roe", card=" c-é1")
    apply(college, "Bea", "Doe", BORN, card="C-é1 ", phone=HOME)
    apply(college, "Bea", "Poe", BORN, card="C-3", phone=HOME)
    apply(college, "Cy", "Lee", card="c-3")
    apply(college, "Di", "Lee", card="C-É1")
    apply(college, "Di", "Lee", card=" ")
    for group_size in (20, 21):
        for student in range(100 * group_size, 101 * group_size):
            college.student(student, campus_id=f"K-{group_size}")

    assert values(link_student_records(spark, college.save())) == [
        (1, "C-é1", 1, 1),
        (2, "C-é1", 2, 1),
        (3, "C-3", 2, 1),
        (4, "C-3", 4, 1),
        (5, "C-É1", 5, 5),
        (6, None, 6, 6),
        *((student, "K-20", student, 2000) for student in range(2000, 2020)),
        *((student, None, student, student) for student in range(2100, 2121)),
    ]


def test_match_group_size_is_unbounded(spark, college):
    for _ in range(200):
        apply(college, "Ada", "Roe", BORN, phone=HOME)

    assert groups(link_student_records(spark, college.save()), "match_id") == [
        [*range(1, 201)]
    ]


def test_person_transcript_includes_all_linked_records(spark, college):
    college.student(1, first_name="Ada", campus_id="C-1")
    college.student(2, first_name="Ada", campus_id="c-1")
    for student, grade in enumerate("ABC", start=1):
        college.take(student, FALL_23, grade)

    rows = values(
        person_transcripts(spark, college.save()), "person_id", "student_id", "grade"
    )

    assert rows == [(1, 1, "A"), (1, 2, "B"), (3, 3, "C")]


def test_readmitted_students_are_linked_with_high_precision_and_recall(spark, college):
    rng = random.Random(9)

    def generate_name() -> str:
        common_name = rng.choice(["Mara", "Nilo", "Bode"])
        return (
            common_name
            if rng.random() < 0.2
            else "".join(rng.sample(_SYLLABLES, 4)).title()
        )

    people = [
        {
            "first": generate_name(),
            "last": generate_name(),
            "birth_date": BORN + timedelta(rng.randrange(4000)),
            "email": f"{i}@mail.example",
            "postcode": f"Q{rng.randrange(50)}",
        }
        for i in range(1500)
    ]
    perturbations = [
        lambda person: {"email": None},
        lambda person: {"last": "Newname", "postcode": "Q99"},
        lambda person: {"last": "Newname", "email": None},
        lambda person: {"first": person["first"].replace("i", "y").replace("e", "é")},
        lambda person: {
            "birth_date": None,
            "last": person["last"].replace("k", "ck").upper(),
        },
    ]
    original_ids = [apply(college, **person) for person in people]
    readmitted_ids = [
        apply(college, **person | rng.choice(perturbations)(person))
        for person in people[:200]
    ]

    predicted = get_linked_pairs(
        link_student_records(spark, college.save()), "match_id"
    )

    assert len(predicted & set(zip(original_ids, readmitted_ids))) >= 0.98 * max(
        len(readmitted_ids), len(predicted)
    )


@pytest.fixture(scope="module")
def sample_people(spark, medium_sample):
    return link_student_records(spark, medium_sample)


def test_matches_agree_with_sample_campus_ids(sample_people):
    cardholders_df = sample_people.dropna(subset="card")

    expected = get_linked_pairs(cardholders_df, "card")
    predicted = get_linked_pairs(cardholders_df, "match_id")

    assert (
        len(expected & predicted) >= 0.95 * len(predicted)
        and len(expected & predicted) >= 0.85 * len(expected) > 20
    )


def test_matches_do_not_depend_on_campus_ids(spark, medium_sample, sample_people):
    records = Records.from_folder(spark, medium_sample)
    masked_records = records.replacing(
        students=records["students"].withColumn("campus_id", lit(""))
    )

    linked_df = link_student_records(spark, masked_records)

    assert groups(linked_df, "person_id") == groups(sample_people, "match_id")
