"""Entity resolution for roster records with misspelt names and changed or missing contacts.

Two records match if they share a contact (an email, a phone or a home address) and their names
match. Neither is sufficient alone: families share phones, and unrelated people share names.

- Name matching ignores case, accents, punctuation and the order of first and last name, and
  tolerates a single-letter typo in one of the two.
- Records that share two contacts may have a typo in both parts, or a transposition in a short name.
- A missing first or last name is imputed from records with the same contact whose other name part
  does not conflict, provided they all agree on the value.
- Matching is unaffected by how many unrelated people share a contact.
- Matches are transitive, through chains of any length.

There is no pairwise comparison. Each record generates keys that matching records have in common,
so the cost scales with the row count, however many rows share a name or a contact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from slot_planner.functions.columns import quote_identifiers
from slot_planner.functions.identity import (
    household_key,
    person_key,
    phone_key,
    plain_text,
)
from slot_planner.operators.census import count_by_group
from slot_planner.operators.graphs import connected_components, build_shared_key_edges
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import checkpoint_table, stage_to_parquet
from slot_planner.tuning import MAX_SPLITS, shuffle_partitions, small_rows

NAME_PARTS = ("first_name", "last_name")
RECORD_KEY = ["_fingerprint", "_digest"]
# In shorter names, a one-letter difference is more likely a different name than a typo.
MIN_LETTERS_FOR_TYPO = 5
# A contact with at least this many sampled rows is a hot key: it has too many rows for one task.
HOT_KEY_SAMPLE_ROWS = 50


def match_people(roster: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its resolved ``person_id``.

    ``listings`` counts the roster rows identical to the record, and ``person_rows`` counts all rows
    for its ``person_id``. ``keeps_slot`` marks one surviving record per person, preferring records
    with a city and then the most complete.

    Matching uses only names and hashes, so full records are shuffled just once, at the end. This
    requires a deterministic roster that returns the same rows on every read.
    """
    columns = quote_identifiers(roster.columns)
    candidates = stage_to_parquet(_find_match_candidates(roster), "candidates")
    components = connected_components(
        _build_match_edges(_fill_missing_name_parts(_build_blocking_keys(candidates)))
    )

    # Node ids are not stable across runs, so derive the person id from a record's digest instead.
    members = lookup_join(
        candidates.drop("contacts", *NAME_PARTS), components, "node", reused=True
    )
    people = members.groupBy("component").agg(
        F.min(struct("no_city", "gaps", "_digest", "node")).alias("best"),
        F.sum("listings").alias("person_rows"),
    )
    matches = lookup_join(members, people, "component").selectExpr(
        *RECORD_KEY,
        "best._digest AS best_digest",
        "person_rows",
        "best.node = node AS keeps_slot",
    )
    records = (
        roster.select(*_record_key_columns(roster), struct(*columns).alias("record"))
        .groupBy(*RECORD_KEY)
        .agg(first("record").alias("record"), count("*").alias("listings"))
    )
    return records.join(matches.hint("merge"), RECORD_KEY, "left").selectExpr(
        "record.*",
        "listings",
        "lower(hex(coalesce(best_digest, _digest))) AS person_id",
        "coalesce(person_rows, listings) AS person_rows",
        "coalesce(keeps_slot, true) AS keeps_slot",
    )


def _record_key_columns(roster: DataFrame) -> list[Column]:
    """Return the columns of the composite record key: a fast 64-bit hash and a 128-bit digest."""
    columns = quote_identifiers(roster.columns)
    fingerprint = xxhash64(*columns, *map(isnull, columns))
    return [
        fingerprint.alias("_fingerprint"),
        unhex(md5(to_json(struct(*columns)))).alias("_digest"),
    ]


def _find_match_candidates(roster: DataFrame) -> DataFrame:
    """Return one ``node`` per record that has a name and shared ``contacts``, with the name normalised.

    Contacts are 64-bit hashes and are joined back to their record on its fingerprint. A collision
    in either hash only matters between records with matching names.
    """
    contacts = _flag_hot_contacts(
        _explode_contact_hashes(roster), _explode_contact_hashes(_sample_rows(roster))
    )
    # Hot contacts are assumed to be shared, so their rows can be salted across partitions.
    contacts = contacts.withColumn("salt", when(col("crowded"), spark_partition_id()))
    contact_window = Window.partitionBy("contact", "salt")
    is_shared = F.min("_fingerprint").over(contact_window) < F.max("_fingerprint").over(
        contact_window
    )
    shared_contacts = contacts.withColumn("shared", is_shared).filter(
        "shared OR salt IS NOT NULL"
    )
    shared_contacts = shared_contacts.groupBy("_fingerprint").agg(
        collect_set("contact").alias("contacts")
    )

    features = roster.select(
        *_record_key_columns(roster),
        *(coalesce(plain_text(part), lit("")).alias(part) for part in NAME_PARTS),
        isnull("city").alias("no_city"),
        expr(
            " + ".join(
                f"int({name} IS NULL)" for name in quote_identifiers(roster.columns)
            )
        ).alias("gaps"),
    )
    return (
        lookup_join(
            features, stage_to_parquet(shared_contacts, "shared"), "_fingerprint"
        )
        .groupBy(*features.columns)
        .agg(count("*").alias("listings"), first("contacts").alias("contacts"))
        .withColumn("node", monotonically_increasing_id())
        .filter("first_name <> '' OR last_name <> ''")
    )


def _explode_contact_hashes(roster: DataFrame) -> DataFrame:
    phones = [phone_key(phone).cast("string") for phone in ("phone1", "phone2")]
    records = roster.select(
        *_record_key_columns(roster),
        array(person_key(), *phones, household_key()).alias("contacts"),
    )
    contacts = records.select("_fingerprint", explode_outer("contacts")).filter(
        "col IS NOT NULL"
    )
    return contacts.selectExpr("_fingerprint", "xxhash64(col) AS contact")


def _sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(
        min(1.0, HOT_KEY_SAMPLE_ROWS / small_rows(df.sparkSession)), seed=0
    )


def _flag_hot_contacts(contacts: DataFrame, sample: DataFrame) -> DataFrame:
    """Flag hot ``contact`` keys in the ``crowded`` column. This affects partitioning, never match results."""
    hot_keys = count_by_group(sample, "contact", "crowd").filter(
        col("crowd") >= HOT_KEY_SAMPLE_ROWS
    )
    hot_keys = broadcast(
        checkpoint_table(hot_keys.orderBy(desc("crowd")).limit(MAX_SPLITS))
    )
    return (
        contacts.join(hot_keys, "contact", "left")
        .withColumn("crowded", isnotnull("crowd"))
        .drop("crowd")
    )


def _build_blocking_keys(candidates: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``contact`` key, a hash of one shared contact, or of two if ``is_pair``."""
    return (
        candidates.withColumn("one", explode("contacts"))
        .withColumn("other", explode("contacts"))
        .filter("one <= other")
        .selectExpr(
            "node",
            "xxhash64(one, other) AS contact",
            "one < other AS is_pair",
            *NAME_PARTS,
        )
    )


def _fill_missing_name_parts(contacts: DataFrame) -> DataFrame:
    """Impute an empty first or last name from records with the same contact.

    Only records whose other name part is equal or empty are used, and they must agree on the value.
    """

    def unpivot_name_parts(df: DataFrame) -> DataFrame:
        stack_expr = "stack(2, 1, first_name, last_name, 2, last_name, first_name) AS (part, text, other_text)"
        return df.selectExpr("node", "contact", stack_expr)

    has_full_name = expr("first_name <> '' AND last_name <> ''")
    incomplete = contacts.filter(~has_full_name)
    related = lookup_join(
        contacts, incomplete.select("contact").distinct(), "contact", "semi"
    )
    join_keys = ["contact", "part", "other_text"]
    known_parts = unpivot_name_parts(related).filter("text <> ''").groupBy(*join_keys)
    known_parts = known_parts.agg(
        F.min("text").alias("least"), F.max("text").alias("most")
    )
    missing_parts = (
        unpivot_name_parts(incomplete)
        .filter("text = ''")
        .withColumn("other_text", explode(array("other_text", lit(""))))
    )
    fill_values = lookup_join(missing_parts, known_parts, join_keys).groupBy(
        "node", "contact"
    )
    fill_values = fill_values.agg(
        expr("if(min(least) = max(most), min(least), '') AS agreed")
    )
    fill_exprs = {
        part: expr(f"coalesce(nullif({part}, ''), agreed, '')") for part in NAME_PARTS
    }
    imputed = lookup_join(
        incomplete, fill_values, ["node", "contact"], "left", reused=True
    ).withColumns(fill_exprs)
    return contacts.filter(has_full_name).unionByName(imputed.drop("agreed"))


def _build_match_edges(contacts: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node (``other``) with the same contact and name variant.

    A name has dozens of variants, so rows are partitioned by contact first to avoid shuffling the
    variants. If all rows for a contact have an identical name, no further variants are generated.
    Only the rows of hot contacts are distributed by variant.
    """
    contacts = _flag_hot_contacts(contacts, _sample_rows(contacts))
    name_hash = xxhash64(*NAME_PARTS)
    contact_window = Window.partitionBy("contact")
    colocated = contacts.filter("NOT crowded").repartition(
        shuffle_partitions(contacts.sparkSession), "contact"
    )
    colocated = colocated.withColumn(
        "varied",
        F.min(name_hash).over(contact_window) < F.max(name_hash).over(contact_window),
    )
    min_node = F.min("node").over(Window.partitionBy("contact", "variant"))
    hot_edges = build_shared_key_edges(
        _build_match_keys(contacts.filter("crowded").withColumn("varied", lit(True)))
    )
    return (
        _build_match_keys(colocated)
        .select("node", min_node.alias("other"))
        .union(hot_edges)
    )


def _build_match_keys(contacts: DataFrame) -> DataFrame:
    """Return one row per ``node``, ``contact`` and name ``variant``. Only ``varied`` rows get multiple variants."""
    first_names = contacts.select(
        "*",
        posexplode(_deletion_variants("first_name", "varied")).alias("slip", "first"),
    )
    names = first_names.withColumn(
        "last",
        explode(_deletion_variants("last_name", "varied AND (is_pair OR slip = 0)")),
    )
    return names.selectExpr(
        "node",
        "contact",
        "xxhash64(least(first, last), greatest(first, last)) AS variant",
    )


def _deletion_variants(name_col: str, typo_condition: str) -> Column:
    """Return hashes of the name and, where ``typo_condition`` holds, of each single-letter deletion.

    Two spellings share a variant if they differ by one deletion, insertion, substitution or adjacent
    transposition. For a contact pair, a short name gets adjacent transpositions instead of deletions,
    with its first letter fixed.
    """
    deletion = f"concat(left({name_col}, i - 1), substring({name_col}, i + 1))"
    transposition = f"concat(left({name_col}, i), reverse(substring({name_col}, i + 1, 2)), substring({name_col}, i + 3))"
    is_long = f"length({name_col}) >= {MIN_LETTERS_FOR_TYPO}"
    max_index = (
        f"if({typo_condition} AND ({is_long} OR is_pair), length({name_col}), 0)"
    )
    variant = f"CASE WHEN i = 0 THEN {name_col} WHEN {is_long} THEN {deletion} ELSE {transposition} END"
    return expr(
        f"array_distinct(transform(sequence(0, {max_index}), i -> xxhash64({variant})))"
    )
