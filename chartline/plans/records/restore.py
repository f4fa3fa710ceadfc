"""Rebuild nested documents from flat records, for events whose source files no longer exist.

Delimited strings are ambiguous in two ways. Titles may contain the separator, so their boundaries
are inferred from each code's reference title. Nulls were dropped during flattening, so a level
with fewer entries than its parent level is aligned using the code book's parent codes.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline_outer,
    isnull,
    lit,
    map_from_entries,
    max_by,
    nullif,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from chartline.functions.text import SEPARATOR, split_values
from chartline.operators.code_book import get_official_entries
from chartline.operators.flatten import RECORD_COLUMNS, RECORD_RULES
from chartline.operators.joins import broadcast_if_small
from chartline.operators.versions import max_row_per_key
from chartline.schemas import EVENT, HEADER, LEVELS, LOOKUPS, SIDES
from chartline.sources import lake
from chartline.workspace import checkpoint

_COMPLAINT = "complaint"
# Maps each delimited list's name to its (code level, code column, title column).
_LIST_COLUMNS = {
    "complaints": (_COMPLAINT, "complaints_id", "complaints_name"),
    **{
        f"{side}_{level}": (level, f"{side}_{level}_code", f"{side}_{level}_title")
        for side in SIDES
        for level in LEVELS
    },
}
_ENTRIES_TYPE = "array<struct<code:string,title:string,parent:string>>"


def restore_documents(records: DataFrame, code_book: DataFrame) -> DataFrame:
    """Return one nested document per distinct record.

    `faithful` is true if flattening the document reproduces the record exactly. Otherwise, the
    stored titles could not be split unambiguously and reference titles were used instead.
    """
    df = _join_term_lookup(records, _build_term_lookup(records, code_book))
    for step in (_look_up_codes, _count_title_parts, _zip_codes_with_titles):
        df = df.withColumn("lists", transform("lists", step))
    df = df.withColumns(
        {name: get("lists", index) for index, name in enumerate(_LIST_COLUMNS)}
    )
    for parent_level, level in pairwise(LEVELS):
        df = df.withColumns(
            {
                f"{side}_{level}": _align_to_parent_level(
                    f"{side}_{level}", f"{side}_{parent_level}"
                )
                for side in SIDES
            }
        )

    complaints = transform(
        "complaints",
        lambda entry: struct(entry["code"].try_cast("bigint"), entry["title"]),
    )
    event = struct(
        *map(_restore_lookup_struct, LOOKUPS),
        complaints,
        *map(_restore_conditions, SIDES),
    ).cast(EVENT)
    stored = struct(*(rule.name for rule in RECORD_RULES))
    round_tripped = struct(*(rule.column("event") for rule in RECORD_RULES))
    return df.withColumn("event", event).select(
        *HEADER, "event", (stored == round_tripped).alias("faithful")
    )


def restore_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct flat table row back into a document with the declared schema.

    Events that exist only as flat rows can then be processed by any job that takes documents.
    """
    return restore_documents(
        lake.stored_records(spark, data_dir), lake.code_book(spark, data_dir)
    )


def _term_key(level: Column | str, code: Column | str) -> Column:
    return concat(level, lit(":"), code)


def _build_term_lookup(records: DataFrame, code_book: DataFrame) -> DataFrame:
    """Build a lookup of term titles and parents from the code book and single-complaint records."""
    single_complaint_records = records.filter(col("complaints_id").rlike(r"\A-?\d+\z"))
    name_counts = single_complaint_records.groupBy(
        col("complaints_id").alias("code"), "complaints_name"
    ).count()
    # An id with no majority name is treated as free text, so its title stays null.
    majority_name = when(
        F.max("count") * 2 > F.sum("count"), max_by("complaints_name", "count")
    )
    complaints = name_counts.groupBy("code").agg(majority_name.alias("title"))
    entries = get_official_entries(code_book).unionByName(
        complaints.withColumn("level", lit(_COMPLAINT)), allowMissingColumns=True
    )
    return entries.select(_term_key("level", "code").alias("term"), "title", "parent")


def _join_term_lookup(records: DataFrame, term_lookup: DataFrame) -> DataFrame:
    """Deduplicate records and add split `lists` and a `known` map of term to (title, parent)."""
    # A non-nullable key stops the join below adding a null filter, so both sides reuse one shuffle.
    digest = coalesce(sha2(to_json(struct(*RECORD_COLUMNS)), 256), lit(""))
    df = max_row_per_key(
        records.select(*RECORD_COLUMNS, digest.alias("digest")), ["digest"], ()
    )
    df = df.withColumn(
        "lists",
        array(*(_split_list_columns(*columns) for columns in _LIST_COLUMNS.values())),
    )
    map_entry = struct("term", struct("title", "parent"))
    term_maps = (
        df.select("digest", inline_outer("lists"))
        .select("digest", "level", explode("codes").alias("code"))
        .select("digest", _term_key("level", "code").alias("term"))
        .join(broadcast_if_small(checkpoint(term_lookup)), "term")
        .groupBy("digest")
        .agg(map_from_entries(collect_set(map_entry)).alias("known"))
    )
    return df.join(term_maps, "digest", "left")


def _split_list_columns(level: str, code_column: str, title_column: str) -> Column:
    """Split delimited code and title columns into `codes` and `pieces` arrays."""
    codes = col(code_column)
    titles = col(title_column)
    has_only_titles = (codes == "") & (titles != "")
    return struct(
        lit(level).alias("level"),
        when(has_only_titles, array(lit(None)))
        .otherwise(split_values(codes))
        .alias("codes"),
        split_values(titles).alias("pieces"),
    )


def _look_up_codes(split: Column) -> Column:
    """Add each code's reference title and parent as `meanings`."""
    lookup_entries = transform(
        split["codes"], lambda code: col("known")[_term_key(split["level"], code)]
    )
    return split.withField("meanings", lookup_entries)


def _count_title_parts(split: Column) -> Column:
    """Add `widths`, the number of delimited parts in each code's reference title (1 if unknown)."""

    def count_parts(entry: Column) -> Column:
        return coalesce(array_size(F.split(entry["title"], SEPARATOR)), lit(1))

    return split.withField("widths", transform(split["meanings"], count_parts))


def _zip_codes_with_titles(split: Column) -> Column:
    """Zip each code with its reassembled title and reference parent."""
    codes = split["codes"]
    parts = split["pieces"]
    part_counts = split["widths"]
    reference_titles = split["meanings"]["title"]
    # Assign extra parts to the first code with no reference title, or to the only code.
    num_extra_parts = size(parts) - _array_sum(part_counts)
    target_pos = when(size(codes) == 1, 1).otherwise(
        array_position(transform(reference_titles, isnull), True)
    )
    adjusted_counts = transform(
        part_counts,
        lambda count, index: count
        + when(index + 1 == target_pos, num_extra_parts).otherwise(0),
    )
    titles = (
        when(num_extra_parts == 0, _join_title_parts(parts, part_counts))
        .when(
            (num_extra_parts > 0) & (target_pos > 0),
            _join_title_parts(parts, adjusted_counts),
        )
        .when(size(parts) == size(codes), parts)
        .when(size(parts) == 0, array())
        .otherwise(reference_titles)
    )
    return arrays_zip(codes, titles, split["meanings"]["parent"]).cast(_ENTRIES_TYPE)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _join_title_parts(parts: Column, part_counts: Column) -> Column:
    """Concatenate consecutive parts into titles, one title per element of `part_counts`."""

    def append_title(acc: Column, count: Column) -> Column:
        title = array_join(F.slice(parts, acc["next"], count), SEPARATOR)
        titles = array_append(acc["titles"], title)
        return struct(titles.alias("titles"), (acc["next"] + count).alias("next"))

    initial_value = struct(array(), lit(1)).cast(
        "struct<titles:array<string>,next:int>"
    )
    return aggregate(part_counts, initial_value, append_title)["titles"]


def _align_to_parent_level(child_column: str, parent_column: str) -> Column:
    """Align child entries to a longer parent array, preserving order and padding with nulls."""

    def align_next(acc: Column, parent: Column) -> Column:
        num_aligned = size(array_compact(acc))
        next_child = get(child_column, num_aligned)
        must_assign = size(child_column) - num_aligned >= size(parent_column) - size(
            acc
        )
        matches_parent = next_child["parent"] == parent["code"]
        return array_append(acc, when(matches_parent | must_assign, next_child))

    aligned = aggregate(parent_column, array().cast(_ENTRIES_TYPE), align_next)
    return when(
        array_size(child_column) < array_size(parent_column), aligned
    ).otherwise(col(child_column))


def _restore_lookup_struct(name: str) -> Column:
    identifier = col(f"{name}_id")
    label = col(f"{name}_name")
    return when(identifier.isNotNull() | label.isNotNull(), struct(identifier, label))


def _restore_conditions(side: str) -> Column:
    """Rebuild a side's conditions. All share the first book and version, the only ones stored."""
    book = nullif(f"{side}_book", lit(""))
    version = col(f"{side}_version").cast("string")
    min_length_padding = array_compact(array(coalesce(book, version)))
    level_columns = [f"{side}_{level}" for level in LEVELS]

    def build_condition(entries: Column) -> Column:
        return struct(
            book,
            version,
            *(entries[name].dropFields("parent") for name in level_columns),
        )

    return transform(arrays_zip(*level_columns, min_length_padding), build_condition)
