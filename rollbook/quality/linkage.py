"""Entity resolution: link student records that belong to the same person.

Pairwise comparison is blocked on email address or phone number, ignoring values shared by too many
students. All other rules use match keys, linking each record to the lowest id with the same key.
Each connected component of these links is one person, so the work scales linearly with the number
of students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    product,
    regexp_replace,
    upper,
    when,
    year,
)

from rollbook.functions.text import (
    normalize_campus_id,
    normalize_name,
    spelling_key,
    trim_to_null,
)
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_totals
from rollbook.plans.dimensions import join_seats
from rollbook.reports.registrar import transcript_lines
from rollbook.sources.deliveries import accepted_rows, validate_lines
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize

# Placeholders that people enter for missing values.
_PLACEHOLDER_NAME_PATTERN = r"^null$"
_PLACEHOLDER_PHONE_PATTERN = r"^\d{0,6}$|(\d)\1{6}$"
_PLACEHOLDER_EMAIL_PATTERN = r"^[^@]*$|^(none|no-?e?mail|no-?reply|unknown|n/?a|test)@"
_MAX_PLACEHOLDER_YEAR = 1901

# Below this length, a single edit can produce a different name rather than a typo.
_MIN_FUZZY_NAME_LENGTH = 5
_BIRTH_DATE_TOLERANCE_DAYS = 366


def link_student_records(
    spark: SparkSession,
    source: Source,
    *,
    max_holders: int = 20,
    max_coincidence: float = 0.01,
) -> DataFrame:
    """Assign a person id to every student record.

    ``match_id`` is the lowest id among students who match on their names (from the students table,
    delivered extracts or applications) and application attributes. It never depends on the card
    number. Matching ignores case, accents, punctuation, common spelling variants and swapped first
    and last names. Two records match if either:

    * They share an email address or phone number and a first name, and their birth dates, if known,
      are at most a year apart. This handles surname changes without merging twins, or a parent and
      child with the same name. If both birth dates are known, first names may differ by one edit.
    * They share a birth date and either a full name, or a first name and a postcode. The expected
      number of other students with those attributes by chance must be at most ``max_coincidence``.

    Names alone are never sufficient, and nulls and placeholders never match. ``person_id`` is the
    lowest id reachable through these matches and shared card numbers. A ``card``, email address or
    phone number shared by more than ``max_holders`` students is treated as missing.
    """
    records = open_records(spark, source)
    students = materialize(
        records["students"].select(
            "student_id",
            *_normalized_name_columns(),
            normalize_campus_id("campus_id").alias("card"),
        )
    )
    applications = materialize(_normalize_forms(records, students))
    lines = validate_lines(records.optional("extract_lines"), "students")
    delivered_students = materialize(accepted_rows(lines, "students")).join(
        students, "student_id", "semi"
    )
    name_columns = ["student_id", "first", "last"]
    names = materialize(
        delivered_students.select("student_id", *_normalized_name_columns())
        .union(students.select(name_columns))
        .union(applications.select(name_columns))
        .dropna(subset="first")
        .distinct()
    )

    contact_edges = _contact_links(applications, names, max_holders)
    match_edges = contact_edges.union(
        _detail_links(applications, names, max_coincidence)
    )
    cards = _drop_common_values(
        students.select("student_id", "card").dropna(), "card", max_holders
    )
    matched = students.select("student_id").join(cards, "student_id", "left")
    matched = materialize(
        _with_component_id(matched, "student_id", match_edges, "match_id")
    )
    card_edges = _anchor_edges(
        matched.select("match_id", "card").dropna(), "match_id", "card"
    )
    resolved = _with_component_id(matched, "match_id", card_edges, "person_id")
    return resolved.select("student_id", "card", "match_id", "person_id")


def person_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """List all transcript lines by person, so that a readmitted student's transcript is complete.

    Each line keeps the student id and name of its original student record.
    """
    records = open_records(spark, source)
    secondary_records = link_student_records(spark, records).filter(
        "person_id != student_id"
    )
    lines = transcript_lines(spark, records)
    id_mapping = materialize(secondary_records.select("student_id", "person_id"))
    linked = join_seats(lines, id_mapping, ["student_id"], records, "left")
    return linked.select(
        coalesce("person_id", "student_id").alias("person_id"), *lines.columns
    )


def _normalize_forms(records: Records, students: DataFrame) -> DataFrame:
    """Normalize the students' applications and correct swapped first and last names."""
    postcode = regexp_replace(upper("postcode"), r"[^\p{L}\p{N}]+", "")
    applications = records.optional("applications").select(
        "student_id",
        *_normalized_name_columns(),
        when(year("birth_date") > _MAX_PLACEHOLDER_YEAR, col("birth_date")).alias(
            "born"
        ),
        _nullify_placeholder(
            lower(trim_to_null("email")), _PLACEHOLDER_EMAIL_PATTERN
        ).alias("email"),
        _nullify_placeholder(
            regexp_replace("phone", r"\D+", ""), _PLACEHOLDER_PHONE_PATTERN
        ).alias("phone"),
        trim_to_null(postcode).alias("postcode"),
    )
    stored_names = students.drop("card").toDF("student_id", "given", "family")
    is_swapped = expr("(first = family OR last = given) AND NOT first <=> given")
    corrected_names = {
        column: when(is_swapped, col(other_column)).otherwise(col(column))
        for column, other_column in [("first", "last"), ("last", "first")]
    }
    return (
        applications.join(stored_names, "student_id")
        .withColumns(corrected_names)
        .select(applications.columns)
    )


def _contact_links(
    applications: DataFrame, names: DataFrame, max_frequency: int
) -> DataFrame:
    contacts = applications.select(
        "student_id", explode(array("email", "phone")).alias("contact")
    )
    contacts = _drop_common_values(
        materialize(contacts.dropna().distinct()), "contact", max_frequency
    )
    candidates = materialize(
        contacts.filter("holders > 1")
        .join(names.select("student_id", "first").distinct(), "student_id")
        .join(
            applications.select("student_id", "born").dropna().distinct(),
            "student_id",
            "left",
        )
    )
    days_apart = F.abs(datediff("a.born", "b.born"))
    meets_min_length = (
        least(length("a.first"), length("b.first")) >= _MIN_FUZZY_NAME_LENGTH
    )
    is_fuzzy_match = meets_min_length & (
        levenshtein("a.first", "b.first", threshold=1) == 1
    )
    return (
        candidates.alias("a")
        .join(candidates.alias("b"), "contact")
        .filter("a.student_id < b.student_id")
        .filter(days_apart.isNull() | (days_apart <= _BIRTH_DATE_TOLERANCE_DAYS))
        .filter(
            (col("a.first") == col("b.first"))
            | (is_fuzzy_match & days_apart.isNotNull())
        )
        .select("a.student_id", col("b.student_id").alias("other_id"))
    )


def _detail_links(
    applications: DataFrame, names: DataFrame, max_chance_matches: float
) -> DataFrame:
    def build_match_key(*columns: str) -> Column:
        return array(*(concat(lit(f"{c}="), col(c).cast("string")) for c in columns))

    match_keys = array(
        build_match_key("name", "born"), build_match_key("first", "born", "postcode")
    )
    student_keys = materialize(
        applications.select("student_id", "born", "postcode")
        .distinct()
        .join(names.withColumn("name", concat("first", lit(" "), "last")), "student_id")
        .select("student_id", explode(match_keys).alias("key"))
        .filter(forall("key", isnotnull))
        .distinct()
    )
    attribute = explode("key").alias("detail")
    attribute_counts = (
        student_keys.select("student_id", attribute)
        .distinct()
        .groupBy("detail")
        .count()
    )
    (student_count,) = student_keys.agg(count_distinct("student_id")).first()
    # Exclude students who share the key, as they would bias its attribute frequency estimates.
    other_student_count = greatest(student_count - col("holders"), lit(1))
    attribute_frequency = (col("count") - col("holders")) / other_student_count
    rare_keys = materialize(
        student_keys.groupBy("key")
        .agg(count("*").alias("holders"), F.min("student_id").alias("other_id"))
        .filter("holders > 1")
        .select("*", attribute)
        .join(attribute_counts, "detail")
        .groupBy("key", "holders", "other_id")
        .agg(product(attribute_frequency).alias("chance"))
        .filter(other_student_count * col("chance") <= max_chance_matches)
    )
    return student_keys.join(rare_keys, "key").select("student_id", "other_id")


def _drop_common_values(
    df: DataFrame, value_column: str, max_frequency: int
) -> DataFrame:
    """Add each value's student count as ``holders`` and drop values above ``max_frequency``.

    ``df`` must have one row per student and value.
    """
    with_counts = with_group_totals(df, [value_column], {"holders": count("*")})
    return with_counts.filter(col("holders") <= max_frequency)


def _anchor_edges(df: DataFrame, node_column: str, value_column: str) -> DataFrame:
    with_min_id = with_group_totals(df, [value_column], {"anchor": F.min(node_column)})
    return with_min_id.filter(col(node_column) != col("anchor")).select(
        node_column, "anchor"
    )


def _with_component_id(
    df: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    components = connected_components(materialize(edges)).toDF(
        node_column, output_column
    )
    return df.join(components, node_column, "left").withColumn(
        output_column, coalesce(output_column, node_column)
    )


def _normalized_name_columns() -> list[Column]:
    normalized = {part: normalize_name(f"{part}_name") for part in ("first", "last")}
    return [
        spelling_key(_nullify_placeholder(name, _PLACEHOLDER_NAME_PATTERN)).alias(part)
        for part, name in normalized.items()
    ]


def _nullify_placeholder(value: Column, pattern: str) -> Column:
    return when(~value.rlike(pattern), value)
