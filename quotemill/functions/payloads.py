"""Strict parsing and serialisation of JSON payloads, inside the JVM.

The loaders must distinguish absent keys from null values and numbers from numeric strings, and
keys are case-sensitive. ``from_json`` loses those distinctions, so each payload is parsed once
into a variant and its fields are extracted into regular columns::

    df = with_fields(with_parsed_json(messages), keys("symbol", "price"))
    df.select(PayloadField("symbol").text, PayloadField("price").number)
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import ColumnOrName

DOCUMENT_COLUMN = "document"

# Decimal notation only. A plain cast would also accept "NaN", "1d" and "0x1p3".
_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+$"

FieldPaths = Mapping[str, str]


@dataclass(frozen=True)
class PayloadField:
    """Accessor for the columns that :func:`with_fields` extracts for one payload field."""

    name: str

    @cached_property
    def text(self) -> Column:
        """The value as a string, or null if it is absent or null."""
        return F.col(f"_text_{self.name}")

    @cached_property
    def number(self) -> Column:
        """The value as a double if it is a finite number, quoted or not, otherwise null."""
        return F.col(f"_number_{self.name}")

    @cached_property
    def absent(self) -> Column:
        """Whether the key is absent from the payload."""
        return F.col(f"_absent_{self.name}")

    @cached_property
    def is_string(self) -> Column:
        """Whether the value is a JSON string."""
        return F.col(f"_quoted_{self.name}")

    @cached_property
    def is_null(self) -> Column:
        """Whether the key is present and its value is JSON null."""
        return self.text.isNull() & ~self.absent

    @cached_property
    def is_blank(self) -> Column:
        """Whether the value is absent, null or an empty string."""
        return self.text.isNull() | (self.text == "")

    @cached_property
    def is_falsy(self) -> Column:
        """Whether the value is blank, or an unquoted false, zero, empty array or empty object."""
        is_falsy_literal = self.text.isin("false", "[]", "{}") | self.number.eqNullSafe(
            0
        )
        return self.is_blank | (is_falsy_literal & ~self.is_string)

    @cached_property
    def is_garbled(self) -> Column:
        """Whether the value is present and non-null, but not numeric."""
        return self.text.isNotNull() & self.number.isNull()

    @cached_property
    def is_unsound(self) -> Column:
        """Whether the key is present but its value is null or not numeric."""
        return self.number.isNull() & ~self.absent

    @cached_property
    def is_bare_number(self) -> Column:
        """Whether the value is an unquoted number."""
        return self.number.isNotNull() & ~self.is_string

    def floored(self, factor: int = 1) -> Column:
        """Multiply the value by ``factor`` (at most 1000) and floor to a bigint; null on overflow.

        The result is exact. Values that would lose precision as a double use a slower decimal path.
        """
        number_col = f"_number_{self.name}"
        decimal_expr = f"try_cast(_text_{self.name} AS decimal(31, 12))"
        return F.expr(
            f"""CASE WHEN abs({number_col}) < 1e15 AND {number_col} = floor({number_col})
                THEN floor({number_col}) * {factor}
            WHEN {number_col} IS NOT NULL
                THEN try_cast(floor({decimal_expr} * {factor}) AS bigint) END"""
        )

    def number_or(self, default: Column | float) -> Column:
        """Return :attr:`number`, or ``default`` if the key is absent."""
        return F.when(self.absent, default).otherwise(self.number)

    def text_or(self, default: Column | str) -> Column:
        """Return :attr:`text`, or ``default`` if the value is absent or null."""
        return F.coalesce(self.text, F.lit(default))


def keys(*names: str, **aliases: str) -> dict[str, str]:
    """Build JSON paths for top-level keys. ``names`` are used as is; ``aliases`` are name=key."""
    return {
        name: f"$.{key}" for name, key in (dict(zip(names, names)) | aliases).items()
    }


def with_parsed_json(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse the payload into a ``document`` variant column; null unless exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in an array with its own hash, which must parse as the second element.

    A DataFrame that already has a ``document`` column is returned unchanged. Payloads with
    duplicate keys are accepted only under :data:`quotemill.session.JSON_SETTINGS`.
    """
    if DOCUMENT_COLUMN in df.columns:
        return df
    sentinel = F.xxhash64(payload_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(payload_col), F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "string") == sentinel
    return (
        df.withColumn("_wrapped", wrapped)
        .withColumn(
            DOCUMENT_COLUMN,
            F.when(is_single_value, F.try_variant_get("_wrapped", "$[0]", "variant")),
        )
        .drop("_wrapped")
    )


def is_empty(payload_col: str = "payload") -> Column:
    """Check whether the payload is null or empty."""
    return F.coalesce(F.octet_length(payload_col), F.lit(0)) == 0


def is_object() -> Column:
    """Check whether the parsed document is a JSON object."""
    return F.try_variant_get(DOCUMENT_COLUMN, "$", "struct<>").isNotNull()


def with_fields(df: DataFrame, paths: FieldPaths) -> DataFrame:
    """Extract the document's values at ``paths`` into columns read via :class:`PayloadField`."""
    templates = {name: _build_extract_template(path) for name, path in paths.items()}
    return _with_extracted_fields(df, templates)


def with_fields_by_layout(
    df: DataFrame, layout_col: str, layouts: Mapping[str, FieldPaths]
) -> DataFrame:
    """Extract fields like :func:`with_fields`, but from payloads in mixed formats.

    ``layout_col`` selects the paths for each row. Fields not in a row's layout are marked absent.
    """
    branches = defaultdict(str)
    for layout_index, paths in enumerate(layouts.values(), start=1):
        for name, path in paths.items():
            branches[
                name
            ] += f"WHEN {layout_index} THEN {_build_extract_template(path)} "
    df = df.withColumn(
        "_layout", F.array_position(F.lit(list(layouts)), F.col(layout_col))
    )
    templates = {name: f"CASE _layout {cases}END" for name, cases in branches.items()}
    return _with_extracted_fields(df, templates)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse each payload for every field the filter references. The barrier also starts a new
    method in the generated code, which helps because the JVM does not JIT-compile very long methods.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def to_json_object(*fields: ColumnOrName, keep_nulls: bool = True) -> Column:
    """Serialise ``fields`` as a single-line JSON object."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()}
    )


def _build_extract_template(path: str) -> str:
    """Build SQL that extracts the value at ``path``, with a placeholder for the target type."""
    return f"try_variant_get({DOCUMENT_COLUMN}, '{path}', '{{type}}')"


def _with_extracted_fields(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Add the field columns in successive, dependent projections. Catalyst prunes unused ones."""
    text_exprs = []
    derived_exprs = []
    number_exprs = []
    for name, template in templates.items():
        text_col = f"_text_{name}"
        variant_expr = template.format(type="variant")
        text_exprs.append(f"{template.format(type='string')} AS {text_col}")
        derived_exprs += [
            f"{text_col} IS NULL AND {variant_expr} IS NULL AS _absent_{name}",
            f"schema_of_variant({variant_expr}) <=> 'STRING' AS _quoted_{name}",
            f"if({text_col} RLIKE r'{_NUMBER_PATTERN}', double({text_col}), NULL) AS _double_{name}",
        ]
        number_exprs.append(
            f"if(abs(_double_{name}) < double('inf'), _double_{name}, NULL) AS _number_{name}"
        )
    df = add_pushdown_barrier(df.selectExpr("*", *text_exprs))
    return df.selectExpr("*", *derived_exprs).selectExpr("*", *number_exprs)
