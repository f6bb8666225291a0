"""JSON object serialisation and parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(*fields: Column | str) -> Column:
    """Serialise the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level ``fields`` as strings. Return null unless ``text`` is a single JSON object.

    Spark's parser stops after the first value, so it would accept trailing content. To detect this,
    the text is wrapped in an array and followed by a sentinel element holding its SHA-256. The
    sentinel is the second element only if the first value spans the entire text. Input cannot
    forge the sentinel because it would have to contain its own hash.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in [*fields, "_seal"])
    checksum = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]'))

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == checksum)
        return F.when(is_valid, F.get(parsed, 0).dropFields("_seal"))

    # Bind the result to a lambda argument so repeated references don't reparse the text.
    parsed = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", STRICT_JSON_OPTIONS)
    return F.transform(F.array(parsed), unwrap_if_valid)[0]
