"""Strict parsing of delivered CSV files, represented as a DataFrame of raw text lines.

Line 1 of a file is the header, with columns in any order, and every later non-empty line is a record. A field may be
enclosed in double quotes, with embedded quotes doubled. Whitespace is not trimmed. Spark's CSV reader accepts invalid
quoting and malformed numbers, which a load must reject, so fields are split and cast with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.operators.joins import lookup_join, measured
from tallystar.operators.ordered import with_running_sums
from tallystar.operators.unions import union_all
from tallystar.sources.filesystem import FileSystem
from tallystar.sources.scratch import materialize
from tallystar.sources.sizes import use_small_partitions, disable_file_packing
from tallystar.sources.specs import ColumnSpec, TableSpec

LINES_SCHEMA = "delivery_id bigint, table_name string, file_no bigint, line_no bigint, line_text string"
FILE_KEY = ["delivery_id", "table_name", "file_no"]
IS_RECORD = "line_no > 1 AND line_text != ''"

# Materialized flag for line 1, used to distinguish headers from records without computing line numbers.
_HEADER_COLUMN = "_header"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33

# Field values treated as null, whether quoted or not.
MISSING_MARKERS = ("", "NaN", "NaT")

_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Split a line into unquoted fields, or null if its quoting is invalid. Most lines have no quotes and use a plain split.
_SPLIT_FIELDS_SQL = rf"""
CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
     WHEN line_text RLIKE r'\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z' THEN transform(
         regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),'),
         field -> IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field))
END
"""

# Run the replacements only on the few lines that have a trailing carriage return, invalid UTF-8 or quotes.
_STRIP_CARRIAGE_RETURN_SQL = r"""
IF(endswith(line_text, '\r') OR NOT is_valid_utf8(line_text), regexp_replace(line_text, r'\r\z', ''), line_text)
"""
_QUOTE_PARITY_SQL = """IF(contains(line_text, '"'), (length(line_text) - length(replace(line_text, '"'))) % 2, 0)"""

# A record within the column length limits cannot span this many lines, so a longer one indicates an unmatched quote.
_MAX_LINES_PER_RECORD = 10_000

_INTEGER_PATTERN = "-?[0-9]+"

# Accepted text format for each type. The subsequent cast rejects numeric overflow and invalid dates.
TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "tinyint": _INTEGER_PATTERN,
    "decimal(18,2)": "-?[0-9]{1,16}(?:[.][0-9]{1,2})?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "[01]",
}


def has_table_files(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    return bool(_find_file_patterns(FileSystem(spark, folder), spec))


def _find_file_patterns(fs: FileSystem, spec: TableSpec) -> list[tuple[str, str]]:
    """Return the (subfolder, glob pattern) pairs that match at least one of the table's files."""
    candidates = [("", f"{spec.name}*.csv"), (f"{spec.name}/", "*.csv")]
    return [
        (subfolder, pattern)
        for subfolder, pattern in candidates
        if fs.has_match(subfolder + pattern)
    ]


def read_delivery(
    spark: SparkSession, folder: str, delivery_id: int, specs: Sequence[TableSpec]
) -> DataFrame:
    """Read a delivery as raw text lines, loading each table from ``<table>*.csv`` or ``<table>/*.csv``.

    ``file_no`` is a hash of the file path. Large files are read in splits, and line numbers are derived from the row
    count of each split, so the lines are not shuffled or materialized twice. A line break inside quotes is part of the
    value and does not end the line. The result has the `LINES_SCHEMA` columns plus a ``_header`` flag for line 1.
    """
    fs = FileSystem(spark, folder)
    sources = [
        (spec.name, *file_pattern)
        for spec in specs
        for file_pattern in _find_file_patterns(fs, spec)
    ]
    if not sources:
        raise FileNotFoundError(f"{fs.root} has no CSV file of any table")

    def read_lines(table_name: str, subfolder: str, pattern: str) -> DataFrame:
        return spark.read.text(
            f"{fs.root}/{subfolder}", pathGlobFilter=pattern, lineSep="\n"
        ).select(
            F.lit(delivery_id).cast("bigint").alias("delivery_id"),
            F.lit(table_name).alias("table_name"),
            F.xxhash64("_metadata.file_path").alias("file_no"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line_text"),
        )

    raw_df = union_all(read_lines(*source) for source in sources)
    stripped_text = F.expr(_STRIP_CARRIAGE_RETURN_SQL)
    derived_columns = {
        "line_text": stripped_text,
        "_return": F.col("line_text").endswith("\r"),
        "_flips": F.expr(_QUOTE_PARITY_SQL),
        _HEADER_COLUMN: (F.col("_split") == 0) & (F.col("_row") % _IDS_PER_TASK == 0),
    }
    # Row IDs are consecutive within a split but depend on the input partitioning, so materialize them before reuse.
    with use_small_partitions(spark), disable_file_packing(raw_df):
        lines_df = materialize(raw_df.withColumns(derived_columns))
    split_key = [*FILE_KEY, "_split"]
    cumulative_line_count = F.sum(F.count("*")).over(
        Window.partitionBy(*FILE_KEY).orderBy("_split")
    )
    splits_df = materialize(
        lines_df.groupBy(*split_key).agg(
            (cumulative_line_count - F.max("_row")).alias("_shift"),
            F.max("_flips").alias("_wraps"),
        )
    )
    # Deduplicating proves the join key is unique, so Spark can eliminate the join when line numbers are not used.
    join_key = F.xxhash64(*split_key).alias("_key")
    offsets_df = splits_df.select(join_key, "_shift").dropDuplicates(["_key"])
    numbered_df = lookup_join(
        lines_df.select("*", join_key), offsets_df, "_key", "left"
    ).withColumn("line_no", F.expr("_row + _shift"))

    columns = [*FILE_KEY, "line_no", "line_text", _HEADER_COLUMN]
    multiline_files_df = splits_df.where("_wraps > 0").select(FILE_KEY)
    if multiline_files_df.isEmpty():
        return numbered_df.select(columns)
    single_line_df, multiline_df = (
        lookup_join(numbered_df, multiline_files_df, FILE_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    # Restore trailing carriage returns before merging, since inside quotes they are part of the value.
    restored_df = multiline_df.selectExpr(
        *FILE_KEY,
        "line_no",
        r"line_text || IF(_return, '\r', '') AS line_text",
        "_flips",
    )
    merged_df = _merge_multiline_records(restored_df).withColumns(
        {"line_text": stripped_text, _HEADER_COLUMN: F.col("line_no") == 1}
    )
    with use_small_partitions(spark):
        return single_line_df.select(columns).unionByName(materialize(merged_df))


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each line that ends inside quotes with the next. ``_flips`` is 1 for a line with an odd number of quotes.

    Records longer than `_MAX_LINES_PER_RECORD` are left unmerged, which makes their first line malformed.
    """
    cumulative_df = materialize(
        with_running_sums(lines_df, {"_so_far": "_flips"}, ["line_no"], FILE_KEY)
    )
    is_multiline = F.expr("_flips = 1 OR _so_far % 2 = 1")
    fragments_df = cumulative_df.where(is_multiline).withColumn(
        "_record", F.expr("(_so_far + 1) DIV 2")
    )
    record_key = [*FILE_KEY, "_record"]
    oversized_df = measured(
        fragments_df.groupBy(record_key)
        .count()
        .where(F.col("count") > _MAX_LINES_PER_RECORD)
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    merged = lookup_join(fragments_df, oversized_df, record_key, "left_anti").groupBy(
        record_key
    )
    merged = merged.agg(
        F.min("line_no").alias("line_no"), merged_text.alias("line_text")
    )
    dfs = (
        cumulative_df.where(~is_multiline),
        merged,
        lookup_join(fragments_df, oversized_df, record_key, "left_semi"),
    )
    return union_all(df.select(*FILE_KEY, "line_no", "line_text") for df in dfs)


def get_distinct_columns(specs: Sequence[TableSpec]) -> list[ColumnSpec]:
    """Return the tables' columns, deduplicated by name. Same-named columns share a type, length and default."""
    return list(
        {column.name: column for spec in specs for column in spec.columns}.values()
    )


def split_records(lines_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Split each record of the given tables into an array of unquoted ``fields``, which is null if it is malformed.

    ``positions`` holds the field index of each column from `get_distinct_columns`, or -1 if the file lacks it. A record
    is malformed if its quoting is invalid, if its field count differs from the header's, or if the header is missing
    or has duplicate or unknown column names.
    """
    lines_df = lines_df.where(F.col("table_name").isin([spec.name for spec in specs]))
    declared_columns = F.split(
        map_lookup("table_name", {spec.name: ",".join(spec.names) for spec in specs}),
        ",",
    )
    is_header, is_record = "line_no = 1", IS_RECORD
    if _HEADER_COLUMN in lines_df.columns:
        is_header = _HEADER_COLUMN
        is_record = f"NOT {_HEADER_COLUMN} AND line_text != ''"
    headers_df = (
        lines_df.where(is_header)
        .select(
            *FILE_KEY,
            F.expr(_SPLIT_FIELDS_SQL).alias("names"),
            declared_columns.alias("declared"),
        )
        .withColumn(
            "wanted", F.lit([column.name for column in get_distinct_columns(specs)])
        )
        .selectExpr(
            *FILE_KEY,
            "IF(array_intersect(names, declared) = names, size(names), NULL) AS width",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS positions",
        )
    )
    return (
        lookup_join(lines_df.where(is_record), measured(headers_df), FILE_KEY, "left")
        .withColumn("fields", F.expr(_SPLIT_FIELDS_SQL))
        .selectExpr(
            *FILE_KEY,
            "line_no",
            "positions",
            "IF(size(fields) = width, fields, NULL) AS fields",
        )
    )


def parse_records(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a table's records into typed columns, with source location, ``malformed`` flag and ``ill_typed`` count.

    Missing and unparsable fields are null, as is every column of a malformed record. A column absent from the file
    takes its default, if it has one, and is flagged in ``<column>_defaulted``.
    """
    indexed_columns = list(enumerate(spec.columns))
    typed_df = (
        split_records(lines_df, [spec])
        .selectExpr(
            "*",
            *[
                f"get(fields, positions[{index}]) AS _{column.name}"
                for index, column in indexed_columns
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{cast_field_sql(f'_{column.name}', column.type)} AS {column.name}"
                for _, column in indexed_columns
            ],
        )
    )
    defaulted_flags = []
    for index, column in indexed_columns:
        if column.default is not None:
            is_absent = F.expr(f"fields IS NOT NULL AND positions[{index}] < 0")
            typed_df = typed_df.withColumn(
                column.name,
                F.when(is_absent, column.default).otherwise(F.col(column.name)),
            )
            defaulted_flags.append(is_absent.alias(f"{column.name}_defaulted"))
    type_error_count_sql = " + ".join(
        f"IF({column.name} IS NULL AND {is_present_sql(f'_{column.name}')}, 1, 0)"
        for column in spec.columns
        if column.type in TYPE_PATTERNS
    )
    checks = [
        F.isnull("fields").alias("malformed"),
        F.expr(type_error_count_sql).alias("ill_typed"),
    ]
    return typed_df.select(
        "delivery_id", "file_no", "line_no", *spec.names, *checks, *defaulted_flags
    )


def validate_records(lines_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Parse and validate the records of several tables in a single pass.

    The result has the columns from `get_distinct_columns`, cast and with defaults applied, plus a ``broken`` flag for
    records that are malformed, lack a required value, or have a value that is unparsable or too long. Columns that do
    not belong to a record's table are null.
    """
    raw_fields = []
    typed_columns = []
    error_conditions = ["fields IS NULL"]
    for index, column in enumerate(get_distinct_columns(specs)):
        name = column.name
        table_names = ", ".join(
            f"'{spec.name}'" for spec in specs if column.name in spec.names
        )
        table_has_column = f"table_name IN ({table_names})"
        raw_fields.append(f"get(fields, positions[{index}]) AS _{name}")
        value = F.expr(cast_field_sql(f"_{name}", column.type))
        if column.default is not None:
            value = F.when(
                F.expr(f"positions[{index}] < 0 AND {table_has_column}"), column.default
            ).otherwise(value)
        typed_columns.append(value.alias(name))
        error_conditions.append(
            f"{name} IS NULL AND "
            + (table_has_column if column.required else is_present_sql(f"_{name}"))
        )
        if column.max_length is not None:
            error_conditions.append(f"length({name}) > {column.max_length}")
    records_df = (
        split_records(lines_df, specs)
        .selectExpr("*", *raw_fields)
        .select("*", *typed_columns)
    )
    is_invalid_sql = (
        f"array_contains(array({', '.join(error_conditions)}), true) IS TRUE AS broken"
    )
    return records_df.selectExpr(
        "delivery_id",
        "table_name",
        *[column.name for column in get_distinct_columns(specs)],
        is_invalid_sql,
    )


def is_present_sql(field_expr: str) -> str:
    """Return a SQL predicate for whether a field has a value. It evaluates to null if the field does not exist."""
    return f"NOT array_contains(array{MISSING_MARKERS}, {field_expr})"


def cast_field_sql(field_expr: str, column_type: str) -> str:
    """Return a SQL expression that casts a raw field to `column_type`, or to null if it is missing or unparsable."""
    if column_type == "string":
        return f"IF({is_present_sql(field_expr)}, {field_expr}, NULL)"
    return f"IF({field_expr} RLIKE r'\\A{TYPE_PATTERNS[column_type]}\\z', try_cast({field_expr} AS {column_type}), NULL)"
