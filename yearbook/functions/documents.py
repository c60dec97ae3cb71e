"""Helpers for parsing JSON with an unreliable schema.

``from_json`` can't parse values that don't match the expected schema. These helpers instead parse JSON into
VARIANT, which stores the type of each value, and cast each field to its expected type on extraction.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Schema of the provider's reference objects: an ID and a label.
REF_TYPE = "struct<id: string, value: string>"

# Any JSON object can be cast to an empty struct, but no other value can.
ANY_OBJECT_TYPE = "struct<>"

# JSON path of the parsed value within a column created by `with_parsed_json`.
_ROOT_PATH = "$[0]"


def with_parsed_json(df: DataFrame, output_column: str, json_text: Column) -> DataFrame:
    """Parse ``json_text`` once into ``output_column``, which is null unless the input is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second element
    only if nothing follows the value. Use `field` to read the resulting column.
    """
    _allow_duplicate_keys(df)
    sentinel = F.xxhash64(json_text).cast("string")
    parsed_df = evaluate_once(
        df,
        **{
            output_column: F.try_parse_json(
                F.concat(F.lit("["), json_text, F.lit(","), sentinel, F.lit("]"))
            )
        },
    )
    return parsed_df.withColumn(
        output_column,
        F.when(
            F.try_variant_get(output_column, "$[1]", "string") == sentinel,
            F.col(output_column),
        ),
    )


def parse_and_extract(json_text: Column, extract: Callable[[Column], Column]) -> Column:
    """Parse ``json_text`` once and apply ``extract`` to the document. The input must be valid JSON."""
    return F.transform(
        F.array(F.try_parse_json(F.concat(F.lit("["), json_text, F.lit("]")))), extract
    )[0]


def field(
    document: Column | str, path: Column | str = "", data_type: str = "string"
) -> Column:
    """Extract the value at a path such as '.source[0]'. Fields that are missing or can't be cast are null."""
    return F.try_variant_get(
        document,
        _ROOT_PATH + path if isinstance(path, str) else extend_path(_ROOT_PATH, path),
        data_type,
    )


def is_object(document: str, path: str = "") -> Column:
    """Check whether the document's value at ``path`` is a JSON object."""
    return field(document, path, ANY_OBJECT_TYPE).isNotNull()


def extend_path(path: Column | str, *segments: Column | str) -> Column:
    """Append ``segments`` to a JSON path, returning an expression evaluated per row."""
    return F.concat(*map(F.lit, (path, *segments)))


def get_object_paths(document: str, path: Column | str) -> Column:
    """Return the paths of the objects in the array at ``path``, or an empty array if there is no such array."""
    items = field(document, path, f"array<{ANY_OBJECT_TYPE}>")
    paths = F.transform(
        items,
        lambda item, index: F.when(
            item.isNotNull(), extend_path(path, "[", index, "]")
        ),
    )
    return F.coalesce(F.array_compact(paths), F.array())


def to_json_with_nulls(*columns: Column | str) -> Column:
    """Serialize the columns as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def append_member(json_object: Column, key: str, json_value: Column | str) -> Column:
    """Append a key and an already serialized value to a non-empty, compact JSON object."""
    # Compact JSON contains no newlines, so appending one ensures that only the final closing brace matches.
    json_prefix = F.replace(
        F.concat(json_object, F.lit("\n")), F.lit("}\n"), F.lit(f',"{key}":')
    )
    return F.concat(json_prefix, json_value, F.lit("}"))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown can't duplicate their expressions."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate JSON keys, keeping the last value. They are valid JSON, but Spark requires a session setting."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
