"""Strict JSON parsing that runs in the JVM, once per row."""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_FIELDS_TYPE = "map<string,variant>"
# Spark compiles each generator to one Java method, and the JVM won't JIT-compile a method that is too large.
_COLUMNS_PER_GENERATOR = 4


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream references don't re-evaluate them.

    Spark inlines a projected expression into every filter that references it. It can't inline
    generator output, so the columns are generated from a single-element array.
    """
    for batch in batched(columns.items(), _COLUMNS_PER_GENERATOR):
        values = F.struct(*(column.alias(name) for name, column in batch))
        rows = rows.select("*", F.inline(F.array(values)))
    return rows


def with_json_fields(
    rows: DataFrame, text: Column, name: str = "fields", shape: str = JSON_FIELDS_TYPE
) -> DataFrame:
    """Parse the top-level fields of ``text`` into a column, which is null unless ``text`` is exactly one JSON object.

    The default output type is a map of variants. Passing a struct type as ``shape`` extracts only the
    listed fields, which is cheaper.

    Duplicate keys are valid JSON, and the last value is used. Spark only allows them through a config
    setting, which ``build_session`` and ``json_session`` enable.
    """
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in an array
    # with its hash as a sentinel. The sentinel is the second element only if there is no trailing content.
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    fields = F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", shape))
    return compute_once(
        compute_once(rows, _sealed=parsed_array), **{name: fields}
    ).drop("_sealed")
