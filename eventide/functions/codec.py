"""JSON codec as Spark column expressions, driven by a declared list of fields.

Decoding runs entirely in the JVM: the value is decoded as UTF-8 (bad bytes
become U+FFFD), parsed once into a VARIANT with Spark's strict parser, and the
field types are read from the variant.  A record is valid when

* its value is not null,
* the text is exactly one JSON object (double-quoted strings, JSON white space
  around it allowed) with no repeated top-level key,
* every required field is present, and not null unless it is ``nullable``,
* every declared field that is present and not null has its type: a string, or a
  64-bit integer (not quoted, no fraction or exponent).

Other keys are ignored and key names are case-sensitive.  An invalid record
gets the first reason that applies: ``null_value``, ``bad_json``,
``repeated_key``, then ``missing_<field>`` or ``bad_<field>`` for the required
fields in their order, then ``bad_optional``.

``MESSAGE`` declares the topic's own messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One field of a message type; ``type`` is ``string`` or ``bigint``.

    ``digits`` lets a string field be sent as an integer of any length, which is
    kept as its decimal text.
    """

    name: str
    type: str = "string"
    required: bool = True
    nullable: bool = False
    digits: bool = False

    def __post_init__(self) -> None:
        if self.type not in ("string", "bigint"):
            raise ValueError(f"field {self.name}: type must be string or bigint, not {self.type}")
        if any(c in self.name for c in "'\"\\"):
            raise ValueError(f"field {self.name}: a name cannot hold quotes or backslashes")

    @property
    def path(self) -> str:
        return f"$.{self.name}" if self.name.isidentifier() else f"$['{self.name}']"


MESSAGE = (
    Field("id", digits=True),
    Field("timestamp", "bigint"),
    Field("data", nullable=True),
    Field("processingTimestamp", "bigint", required=False),
    Field("enrichmentData", required=False),
)


def tolerate_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser accept objects that repeat a key.

    Only repeated top-level keys make a message invalid, and they are found
    separately; without this setting the parser refuses nested ones as well.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def value_text(value: Column) -> Column:
    """A binary value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _one_value(text: Column) -> Column:
    """True when the text is exactly one element of a JSON array, with or without a second after it."""
    length = lambda end: F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    return (length("]") == 1) & (length(",0]") == 2)


def _one_object_root(text: Column) -> Column:
    """True when the text ends with the object the parser read, with nothing after it.

    The text must end (before JSON white space) with ``}``.  If that is its
    only ``}``, nothing can follow the object; otherwise the text inside
    brackets must be an array of one element, and of two with ",0" after it.
    """
    end = F.length(F.rtrim(text, F.lit(" \t\n\r")))
    ends_with_brace = F.substring(text, end, 1) == F.lit("}")
    only_brace = F.instr(text, "}") == end
    return ends_with_brace & (only_brace | _one_value(text))


def decode_value(df: DataFrame, value: str = "value", fields: Sequence[Field] = MESSAGE) -> DataFrame:
    """Add ``raw``, ``reason`` and the declared fields for a binary or text column.

    ``raw`` is the decoded text and ``reason`` is null for a valid record;
    the fields are null unless the record is valid.  The work is
    staged over several projections so the text is parsed into a variant
    once per record, each field is looked up in it once, and every check
    reads those results.
    """
    tolerate_repeated_keys(df.sparkSession)
    keep = [c for c in df.columns]
    at = range(len(fields))
    staged = df.select(*keep, value_text(F.col(value)).alias("raw"))
    staged = staged.select(*keep, "raw", F.try_parse_json("raw").alias("_v"))
    v, text = F.col("_v"), F.col("raw")
    # Each field's sub-variant is looked up once; its type and value are
    # both read from it.
    found = [f"_f_{i}" for i in at]
    staged = staged.select(
        *keep, "raw", "_v", F.coalesce(_one_object_root(text), F.lit(False)).alias("_single"),
        *[F.variant_get(v, f.path, "variant").alias(found[i]) for i, f in enumerate(fields)])
    types = [f"_t_{i}" for i in at]
    present = sum((F.col(c).isNotNull().cast("int") for c in found), F.lit(0))
    colons = F.length(text) - F.length(F.replace(text, F.lit(":")))
    staged = staged.select(
        *keep, "raw", "_single", *found,
        (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT") & F.col("_single")).alias("_obj"),
        *[F.schema_of_variant(F.col(found[i])).alias(types[i]) for i in at],
        # every key has a colon, so only a text with more colons than fields can repeat one
        F.when(v.isNotNull() & (colons > present), F.json_object_keys(text)).alias("_parse_keys"))
    keys = F.col("_parse_keys")
    long = {i: f"_long_{i}" for i, f in enumerate(fields) if f.digits}
    staged = staged.select(
        *keep, "raw", "_obj", *found, *types, (F.size(keys) != F.size(F.array_distinct(keys))).alias("_repeated"),
        # integers beyond 64 bits parse as decimals or doubles; their digits are in the text
        *[F.when(F.col(types[i]).startswith("DECIMAL") | (F.col(types[i]) == "DOUBLE"),
                 F.regexp_extract(F.get_json_object(text, fields[i].path), "^-?[0-9]+$", 0)).alias(c)
          for i, c in long.items()])

    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(~F.coalesce(F.col("_obj"), F.lit(False)), F.lit("bad_json"))
              .when(F.col("_repeated"), F.lit("repeated_key")))
    for i, f in sorted(enumerate(fields), key=lambda x: not x[1].required):
        kind = F.col(types[i])
        allowed = [f.type.upper(), *["BIGINT"] * f.digits, *["VOID"] * (f.nullable or not f.required)]
        bad = ~kind.isin(allowed)
        if f.digits:
            bad = bad & (F.coalesce(long[i], F.lit("")) == "")
        if f.required:
            reason = reason.when(kind.isNull(), F.lit(f"missing_{f.name}")).when(bad, F.lit(f"bad_{f.name}"))
        else:
            reason = reason.when(kind.isNotNull() & bad, F.lit("bad_optional"))
    # The reason leaves through a one-element generator.  A filter on it
    # (such as "valid only") then stays above the parse; pushed below it,
    # Catalyst would inline the parse into the filter once per check.
    staged = staged.select(*keep, "raw", *long.values(), *found, F.explode(F.array(reason)).alias("reason"))
    valid = F.col("reason").isNull()
    values = [F.variant_get(F.col(found[i]), "$", f.type) for i, f in enumerate(fields)]
    for i, c in long.items():
        values[i] = F.coalesce(c, values[i])
    return staged.select(*keep, "raw", "reason", *[F.when(valid, c).alias(f.name) for f, c in zip(fields, values, strict=True)])


def is_json_columns(value: Column) -> dict[str, Column]:
    """Schemaless view of a value: is it one JSON value, of which kind, with which keys.

    Repeated keys do not make text invalid JSON, only an invalid message; the
    session must tolerate them (``tolerate_repeated_keys``).
    """
    text = value_text(value)
    v = F.try_parse_json(text)
    single_root = _one_value(text)
    is_json = F.coalesce(v.isNotNull() & single_root, F.lit(False))
    sch = F.schema_of_variant(v)
    json_type = (
        F.when(~is_json, F.lit(None).cast("string"))
        .when(sch.startswith("OBJECT"), F.lit("object"))
        .when(sch.startswith("ARRAY"), F.lit("array"))
        .when(sch == "STRING", F.lit("string"))
        .when(sch == "BOOLEAN", F.lit("boolean"))
        .when(sch == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
    top_keys = F.when(json_type == "object", F.array_sort(F.array_distinct(F.json_object_keys(text))))
    return {"raw": text, "is_json": is_json, "json_type": json_type, "top_keys": top_keys}


def encode_fields(fields: Sequence[Field], values: Sequence[Column]) -> Column:
    """Compact JSON text of a message: its fields in declared order.

    A required nullable field is written as ``null`` when it is null; other null
    fields are left out.  ``to_json`` drops null fields, so the former go
    through a variant, whose JSON null survives.
    """
    null = F.parse_json(F.lit("null"))
    return F.to_json(F.struct(*[
        (F.coalesce(c.cast("variant"), null) if f.required and f.nullable else c).alias(f.name)
        for f, c in zip(fields, values, strict=True)]))


def encode_json(*values: Column) -> Column:
    """Compact JSON text of a topic message, from its five fields in order."""
    return encode_fields(MESSAGE, values)
