"""Strict JSON parsing that accepts exactly one object."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from visitloom.schemas import build_schema


def parse_object(
    text: Column, schema: StructType, single_quotes: bool = False
) -> Column:
    """Parse a single JSON object with `schema`, returning null for any other input or a field type mismatch.

    `from_json` stops after the first value and ignores trailing content. Wrapping the input as the first of two array
    elements forces it to keep parsing, unless the input itself closes that array. In that case the parsed array is the
    same regardless of what is appended, which the array length check detects.
    """
    envelope_schema = build_schema(values=ArrayType(schema), error=StringType())
    options = {
        "columnNameOfCorruptRecord": "error",
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
    }
    parsed = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit(",null]}")), envelope_schema, options
    )

    def unwrap(result: Column) -> Column:
        length, padded_length = (
            F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
            for end in ("]", ",0]")
        )
        is_single_value = (length == 1) & (padded_length == 2)
        is_valid = (
            result["error"].isNull()
            & (F.size(result["values"]) == 2)
            & (~text.contains("]") | is_single_value)
        )
        return F.when(is_valid, F.get(result["values"], 0))

    # Bind the result to a lambda argument so the JSON is parsed once rather than once per field access.
    return F.get(F.transform(F.array(parsed), unwrap), 0)
