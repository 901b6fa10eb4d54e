"""Correct quarantined lines whose notation alone is wrong and judge them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.operators.validation import ERRORS, evaluate_rules, store_values
from lendstar.schema import BUSINESS_COLUMNS, DATE_COLUMNS, DECIMAL_COLUMNS, RAW_SCHEMA

# Unicode's white space, and the zero-width space.
BLANKS = "".join(map(chr, (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x200B)))

REPLAYED_FROM = ("rejection_id", "rejection_reason")


def original_lines(rejected: DataFrame) -> DataFrame:
    """The lines as delivered, read back from ``raw_record``, with their quarantine id and reasons."""
    line = F.from_json("raw_record", RAW_SCHEMA, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return rejected.select(*REPLAYED_FROM, line.alias("line")).select(*REPLAYED_FROM, "line.*")


def corrected(column: str) -> Column:
    """A field without blanks around it; days written DD/MM/YYYY and decimal commas in standard notation."""
    value = F.btrim(F.col(column), F.lit(BLANKS))
    if column in DATE_COLUMNS:
        return F.regexp_replace(value, r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
    if column in DECIMAL_COLUMNS:
        return F.regexp_replace(value, r"^([+-]?\d+),(\d+)\z", "$1.$2")
    return value


def judge_again(rejected: DataFrame, staged: DataFrame) -> DataFrame:
    """Every quarantined line once, corrected, typed and judged by all rules.

    The repeated-id rule looks at the corrected lines and the ``staged`` rows together.
    Columns: rejection_id and rejection_reason as quarantined; remaining_reason, NULL
    if no rule fails any more; accepted; the 42 fields, typed but for the application
    id NULL unless accepted; source_file and raw_ingested_at.
    """
    lines = original_lines(rejected).withColumns({c: corrected(c) for c in BUSINESS_COLUMNS})
    judged = evaluate_rules(lines, carried=REPLAYED_FROM, other_ids=staged.select("application_id"))
    passes = F.size(ERRORS) == 0
    values = dict(zip(BUSINESS_COLUMNS, store_values(judged)))
    return judged.select(
        *REPLAYED_FROM,
        F.when(~passes, F.array_join(ERRORS, "; ")).alias("remaining_reason"),
        passes.alias("accepted"),
        *["application_id" if c == "application_id" else F.when(passes, value).alias(c) for c, value in values.items()],
        "source_file",
        F.col("ingested_at").alias("raw_ingested_at"),
    )
