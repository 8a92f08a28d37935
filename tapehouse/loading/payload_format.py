"""Schema definition and validation for JSON batches.

A body is an object with up to three arrays of records: `sources`, `assets` and `time_series`.
Unknown keys are ignored. Each batch stays in one row, so batch-level validation needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    is_variant_null,
    isnull,
    json_object_keys,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from tapehouse.functions import bags, times
from tapehouse.functions.evaluation import let, pushdown_barrier
from tapehouse.loading.load import NO_POSITION


def _to_json_object(value: Column) -> Column:
    return let(
        bags.to_unmasked_json(value), lambda text: when(text.startswith("{"), text)
    )


@dataclass(frozen=True)
class FieldSpec:
    """Schema of a record field. `read` parses its JSON value, returning null if it is invalid.

    An optional field without a default also accepts JSON null.
    """

    name: str
    read: Callable[[Column], Column] = bags.as_text
    required: bool = False
    default: str | None = None
    stored_as: str | None = None
    alias: str | None = None

    @property
    def column(self) -> str:
        """The column that the field is stored in."""
        return self.stored_as or self.name

    def given(self, raw_record: Column) -> Column:
        """Return the raw variant, or null if absent. Fall back to `alias` if `name` is absent."""
        value = raw_record[self.name]
        return coalesce(value, raw_record[self.alias]) if self.alias else value

    def problem(self, raw_record: Column, value: Column) -> Column:
        """Return 'missing', 'invalid' or null, where `value` is the result of `read`."""
        raw_value = self.given(raw_record)
        if self.required:
            error = when(raw_value.isNull(), "missing").otherwise("invalid")
        elif self.default is not None:
            error = when(raw_value.isNotNull(), "invalid")
        else:
            error = when(raw_value.isNotNull() & ~is_variant_null(raw_value), "invalid")
        return when(value.isNull(), error)


SECTIONS = {
    "sources": (
        FieldSpec("source_id", required=True),
        FieldSpec("name", required=True),
        FieldSpec("vendor_type", default="sample"),
        FieldSpec("api_url"),
        FieldSpec("license"),
        FieldSpec("attributes", _to_json_object, default=bags.EMPTY_JSON_OBJECT),
        FieldSpec("valid_from", times.parse_time),
    ),
    "assets": (
        FieldSpec("asset_id", required=True),
        FieldSpec("symbol", required=True),
        FieldSpec("name", required=True),
        FieldSpec("class", required=True, stored_as="asset_class", alias="asset_class"),
        FieldSpec("region", required=True),
        FieldSpec("currency"),
        FieldSpec("description"),
        FieldSpec("attributes", _to_json_object, default=bags.EMPTY_JSON_OBJECT),
        FieldSpec("valid_from", times.parse_time),
    ),
    "time_series": (
        FieldSpec("asset_id", required=True),
        FieldSpec("source_id", required=True),
        FieldSpec("timestamp", times.parse_time, required=True, stored_as="ts"),
        FieldSpec("indicators", _to_json_object, required=True),
        FieldSpec("quality", _to_json_object, default=bags.EMPTY_JSON_OBJECT),
        FieldSpec("provenance", _to_json_object, default=bags.EMPTY_JSON_OBJECT),
    ),
}


def explode_records(payloads: DataFrame) -> DataFrame:
    """Explode the three sections into one row per raw record, including invalid records."""

    def extract_sections(get_field: bags.FieldGetter) -> Column:
        elements = array(*(get_field(name, "array<variant>") for name in SECTIONS))
        return map_from_arrays(lit(list(SECTIONS)), elements)

    def extract(name: str) -> Column:
        return try_variant_get("element", f"$.{name}", "variant")

    is_point = col("section") == "time_series"
    sections = explode(bags.parse_untrusted_json(col("body"), extract_sections))
    return (
        _with_masked_overflow(payloads)
        .select("payload_id", sections.alias("section", "elements"))
        .select("*", posexplode("elements").alias("position", "element"))
        .withColumn(
            "time",
            when(is_point, extract("timestamp")).otherwise(extract("valid_from")),
        )
        .withColumn("record", bags.to_unmasked_json(col("element")))
        .select(
            "payload_id",
            "section",
            "position",
            bags.as_text(extract("asset_id")).alias("asset_id"),
            bags.as_text(extract("source_id")).alias("source_id"),
            times.parse_time(col("time")).alias("record_time"),
            array_size(json_object_keys("record")).alias("field_count"),
            "record",
        )
    )


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each `body`, replacing it with `violations` and one typed array per section.

    Defaults are filled in. A batch with any violation gets empty arrays. Supports streaming input.
    """
    document, violations_expr, sections = _build_validation_exprs()
    return (
        _with_masked_overflow(payloads)
        .withColumn("document", pushdown_barrier(document))
        .withColumn("violations", pushdown_barrier(violations_expr))
        .withColumns(sections)
        .drop("body", "document")
    )


def violations(checked: DataFrame) -> DataFrame:
    """Return one row per violation, with its `section`, `position`, `field` and `problem`."""
    return checked.select(
        *checked.drop("violations", *SECTIONS).columns, inline("violations")
    )


def _with_masked_overflow(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn(
        "body", pushdown_barrier(bags.mask_overflowing_numbers(col("body")))
    )


@cache
def _build_validation_exprs() -> tuple[Column, Column, dict[str, Column]]:
    """Build the large expressions for `check_payloads`. Cached so a stream builds them once."""
    document = bags.parse_untrusted_json(
        col("body"),
        lambda get_field: struct(
            *(_parse_section(get_field, name).alias(name) for name in SECTIONS)
        ),
    )
    violations_expr = when(
        isnull("document"), _json_type_violation("body", lit(NO_POSITION))
    ).otherwise(concat(*map(_section_violations, SECTIONS)))
    is_valid = size("violations") == 0
    sections = {
        name: coalesce(when(is_valid, _fill_defaults(name)), array())
        for name in SECTIONS
    }
    return document, violations_expr, sections


def _parse_section(get_field: bags.FieldGetter, section: str) -> Column:
    """Parse a section into `records` with a value and a problem per field, or null if absent."""
    fields = SECTIONS[section]
    names = [name for field in fields for name in (field.name, field.alias) if name]
    elements = get_field(
        section, f"array<struct<{', '.join(f'{name}: variant' for name in names)}>>"
    )

    def parse_record(raw_record: Column) -> Column:
        def with_problems(values: Column) -> Column:
            problems = array(
                *(field.problem(raw_record, values[field.column]) for field in fields)
            )
            return struct(values.alias("values"), problems.alias("problems"))

        values = [
            field.read(field.given(raw_record)).alias(field.column) for field in fields
        ]
        return when(raw_record.isNotNull(), let(struct(*values), with_problems))

    def wrap_if_present(records: Column) -> Column:
        is_present = records.isNotNull() | get_field(section, "variant").isNotNull()
        return when(is_present, struct(records.alias("records")))

    return let(transform(elements, parse_record), wrap_if_present)


def _fill_defaults(section: str) -> Column:
    def value_or_default(record: Column, field: FieldSpec) -> Column:
        return coalesce(record["values"][field.column], lit(field.default)).alias(
            field.column
        )

    return transform(
        f"document.{section}.records",
        lambda record: struct(
            *(value_or_default(record, field) for field in SECTIONS[section])
        ),
    )


def _build_violation(
    section: str, position: Column, field: str, problem: Column
) -> Column:
    return struct(
        lit(section).alias("section"),
        position.alias("position"),
        lit(field).alias("field"),
        problem.alias("problem"),
    )


def _json_type_violation(section: str, position: Column) -> Column:
    """Return a single-violation array for a body, section or record of the wrong JSON type."""
    return array(_build_violation(section, position, "", lit("invalid")))


def _section_violations(section: str) -> Column:
    def validate_record(record: Column, position: Column) -> Column:
        checks = [
            _build_violation(section, position, field.name, record["problems"][index])
            for index, field in enumerate(SECTIONS[section])
        ]
        failed = F.filter(array(*checks), lambda check: check["problem"].isNotNull())
        return when(record.isNull(), _json_type_violation(section, position)).otherwise(
            failed
        )

    parsed = col("document")[section]
    return (
        when(parsed.isNull(), array())
        .when(
            parsed["records"].isNull(), _json_type_violation(section, lit(NO_POSITION))
        )
        .otherwise(flatten(transform(parsed["records"], validate_record)))
    )
